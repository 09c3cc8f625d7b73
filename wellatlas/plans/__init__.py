"""DataFrame transformations that build the project's tables and reports.

Plans perform no I/O; the functions in ``wellatlas.jobs`` read inputs and write results.
"""
