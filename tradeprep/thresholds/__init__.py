"""Reports for tuning and evaluating the price cutoff and the active-weeks rule."""
