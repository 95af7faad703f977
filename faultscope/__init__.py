"""Find out which batch jobs fail, where and why, from a scheduler's task history and its logs."""

__version__ = "0.1.0"
