-- uses: errors
WITH causes(place, pattern, label) AS (
    VALUES (1, 'Connection refused: no further information', 'Connection refused'),
           (2, 'connection was forcibly closed', 'Connection closed'),
           (3, 'Connection reset', 'Connection reset'),
           (4, 'Failed to connect', 'Connection failed'),
           (5, 'ConnectionResetError', 'Connection reset error'),
           (6, 'Exception in connection from /', 'Connection Exception'),
           (7, 'OutOfMemoryError', 'Out of memory'),
           (8, 'There is not enough space on the disk', 'Out of memory'),
           (9, 'TimeoutException', 'Timeout error'),
           (10, 'Error while sending', 'Error while sending'),
           (11, 'Error while receiving', 'Error while receiving'),
           (12, 'fetch', 'Fetch failure while reading to or from disk'),
           (13, 'PermissionError', 'Permissions error'),
           (14, 'Python worker failed to connect back', 'Lost worker connection'),
           (15, 'Python worker exited unexpectedly (crashed)', 'Python worker crashed'),
           (16, 'Caused by: java.io.EOFException', 'End of file exception'),
           (17, 'UncaughtExceptions', 'Uncaught exception')
)
SELECT file_path, line AS message,
       coalesce((SELECT arg_max(label, place) FROM causes WHERE contains(lower(line), lower(pattern))),
                'Miscellaneous error') AS description
FROM errors
WHERE source = 'spark' AND is_last
