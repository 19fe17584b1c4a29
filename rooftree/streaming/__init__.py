"""Structured Streaming versions of the jobs, for processing input as it arrives.

Files are delivered at least once and in any order, and late rows are never dropped. Every job therefore
produces the same final tables regardless of micro-batch boundaries, replays or restarts.
"""
