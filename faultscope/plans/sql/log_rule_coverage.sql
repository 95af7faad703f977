-- uses: log_lines
SELECT rule_id, kind, pattern, count(*) FILTER (matched) AS matched_lines,
       count(DISTINCT (source, file_path)) FILTER (matched) AS matched_files, count(*) FILTER (folded) AS folded_lines
FROM (SELECT *, contains(CASE kind WHEN 'false_alarm' THEN line ELSE lower(line) END, pattern) AS matched,
             contains(lower(line), lower(pattern)) AS folded
      FROM log_rules LEFT JOIN log_lines ON true)
GROUP BY rule_id, kind, pattern
