"""Column expressions for timestamps, clients, paths, log lines, rules and display formatting."""
