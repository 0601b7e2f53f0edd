"""Business logic implemented as DataFrame transformations.

Operators never read the clock or modify stored tables, so batch and streaming jobs can share them.
"""
