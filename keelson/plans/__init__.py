"""Runnable jobs: each reads the stored tables from a folder and returns a DataFrame.

Every job takes ``(spark, tables_dir)`` plus keyword parameters whose
defaults are the job's standard settings.
"""
