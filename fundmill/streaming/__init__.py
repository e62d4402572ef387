"""Structured Streaming jobs that incrementally update results as rows and files arrive in an inbox folder."""
