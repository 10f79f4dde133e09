"""Jobs that prepare training text: cleaning, deduplication, filtering, mixing.

Nothing else in the library imports this package, so it can be left out.
"""
