"""Models fitted to the prepared tables: price indexes, change points, factors, states and predictions.

Data that scales with the number of trades or collections is aggregated in Spark. NumPy only processes
one batch of collections within a task, weekly aggregates, or a panel verified to be small.
"""
