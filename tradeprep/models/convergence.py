"""Convergence warnings for iterative models."""

import warnings


class ConvergenceWarning(RuntimeWarning):
    """A fit reached its iteration limit before converging; its last estimate is returned."""


def warn_unconverged(model_name: str, iterations: int) -> None:
    """Issue a ``ConvergenceWarning``."""
    warnings.warn(
        f"{model_name} did not converge in {iterations} iterations",
        ConvergenceWarning,
        stacklevel=3,
    )
