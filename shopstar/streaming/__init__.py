"""Structured Streaming jobs over the order feed: landing, cleaning and a
running monthly revenue. Progress lives in each query's checkpoint folder, so
a restart resumes where the last committed micro-batch ended."""
