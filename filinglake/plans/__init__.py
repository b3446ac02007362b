"""Domain logic, implemented as DataFrame transformations.

Nothing here reads from a path or modifies a table. Functions that reuse an intermediate result checkpoint it, so
calling them triggers execution of that part of the plan.
"""
