"""Streaming jobs that update tables incrementally as events, log lines and files arrive.

Events can arrive weeks late and must not be dropped, so these jobs don't use watermarks. Each job stores its
checkpoint and tables under one folder and resumes from there on restart.
"""
