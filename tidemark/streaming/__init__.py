"""Structured Streaming jobs over landed delta files.

Every job reads a landing folder with the file source and a fixed schema, keeps its
progress in a checkpoint (each file is taken once, also across restarts) and is
meant to be run with ``trigger(availableNow=True)`` on a schedule, or continuously.
"""

__all__ = [
    
]
