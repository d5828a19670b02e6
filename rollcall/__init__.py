"""Change tracking and reporting for a voter register published as dated full snapshots.

The package is a set of lazy Spark DataFrame functions: sources read the landing area and the
staged history, operators diff snapshots and build the current register and its reports,
plans publish partitioned tables incrementally, and streaming runs the same work on arrival.
"""
