"""Structured Streaming jobs for the call, registration, listing and review request feeds.

Each job stores its checkpoint and tables in one folder and can be stopped and restarted at any point.
No job sets a watermark, because calls arrive weeks late and out of order and must all be processed.
"""
