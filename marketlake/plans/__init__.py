"""Logical plans of the marketplace model: silver, gold, reports and analyses.

Every function here takes DataFrames and returns a DataFrame without running
an action, so Spark plans each published table as one job.
"""
