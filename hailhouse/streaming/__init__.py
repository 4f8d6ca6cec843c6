"""Structured Streaming jobs that update warehouse tables as trip files arrive.

Trips arrive days late and some have timestamps years in the future, so a watermark would drop valid
rows, and without one Spark's state store would grow without bound. These jobs therefore keep their
state in the output table: each micro-batch reads and rewrites only the affected partitions.
"""
