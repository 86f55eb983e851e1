"""Jobs and analyses.

Each subpackage has modules of DataFrame transformations, and a `queries` module that runs them on a directory of
tables. The `.sql` files are equivalent plain SQL implementations, and the tests compare the two.
"""
