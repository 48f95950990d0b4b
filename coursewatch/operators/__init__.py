"""DataFrame-to-DataFrame transformations.

Operators that take a log ignore rows with a missing user or timestamp. Each is designed to handle
data skew, where a single user, such as a shared demo account, may account for a third of all rows.
"""
