"""Runnable jobs: each takes ``(spark, source)`` where ``source`` is a folder of table exports.

See :mod:`roomwise.plans.jobs` for the catalogue.
"""
