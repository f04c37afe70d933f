"""Batch refresh pipeline: seven stages from raw exports to dashboard data.

Stages exchange data only through the output directory. Each stage module defines ``run``, which
writes its results and overwrites earlier ones, and ``summary``, which reads them back.
"""
