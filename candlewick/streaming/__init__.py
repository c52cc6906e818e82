"""Continuous refreshes over landing folders with Structured Streaming.

Each refresh reads its landing folder as a file stream and applies it in
``foreachBatch``.  State lives in the output tables, not in a streaming state
store: the version of a table names the date, run or batch that it holds, and
the stream checkpoint records which files each micro-batch read, so a restart
neither replays nor skips anything.
"""
