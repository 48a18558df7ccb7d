"""Convergence check for Spark ML estimators, which otherwise stop silently at their iteration limit."""

MOST_ITERATIONS = 1000


class ConvergenceError(RuntimeError):
    """Raised when training reaches the iteration limit, so the model is not published."""


def require_convergence(model_name: str, iterations: int) -> None:
    """Raise `ConvergenceError` if training reached the iteration limit."""
    if iterations >= MOST_ITERATIONS:
        raise ConvergenceError(
            f"fitting {model_name} did not converge in {iterations} iterations"
        )
