"""Jobs that read sources, apply operators and write the results to a warehouse.

Jobs never read the system clock. Time-dependent logic takes the time as an argument.
"""
