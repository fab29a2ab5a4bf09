"""Column expressions shared by the jobs: times, money, geography and text.

All are compositions of Spark built-in functions, so they stay inside
whole-stage code generation and run on the executors.
"""
