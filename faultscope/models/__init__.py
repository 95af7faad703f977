"""Models trained on task history and logs."""
