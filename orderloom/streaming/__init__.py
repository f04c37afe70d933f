"""Structured Streaming jobs that keep tables up to date between batch refreshes.

Rows can arrive weeks late and must still be processed, so no job sets a watermark. The final tables
do not depend on arrival order, batch sizes or restarts.
"""
