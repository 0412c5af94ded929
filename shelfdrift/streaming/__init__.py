"""Structured Streaming jobs that process files as they arrive.

Pages can arrive weeks late, so no job drops late data with a watermark unless configured to. Every
job stores its checkpoint alongside its output and can be stopped and restarted at any time.
"""
