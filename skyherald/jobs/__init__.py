"""Jobs that apply operators to a store within a single transaction.

Each job takes a `Transaction`, so several can be combined into one atomic step, and the same job
can be used in both scheduled runs and micro-batches.
"""
