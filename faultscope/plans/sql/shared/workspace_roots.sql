-- Every listing of a workspace, with its cleaned path.
SELECT rtrim(replace(root_path, '\', '/'), '/') AS workspace FROM workspaces
