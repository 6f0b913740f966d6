"""Long-running services built on Structured Streaming.

None of them sets a watermark, because producers replay historical series and late readings must not
be dropped. Results are independent of micro-batch boundaries and restarts.
"""
