"""Structured Streaming jobs that update tables incrementally.

Deliveries can arrive days late and must still be processed, so these jobs use no watermark. Results
do not depend on arrival order or batch boundaries, and a stopped job resumes from the checkpoint
and tables in its folder.
"""
