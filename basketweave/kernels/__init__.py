"""NumPy kernels that run on Arrow batches inside Spark tasks.

Each is a matrix or bitwise operation that would otherwise need one Spark row per cell. Spark
partitions the input and aggregates or ranks the output.
"""
