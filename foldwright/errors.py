"""Exception types, and helpers that summarize errors for reports."""

from collections import defaultdict
from collections.abc import Mapping


class DatasetError(ValueError):
    """The input files or tables cannot be used."""


class ModellingError(RuntimeError):
    """No model could be fitted."""


class InvalidSubmission(ValueError):
    """A submission does not match its template."""


def summarise(errors: Mapping[str, str]) -> str:
    """Format failures as a single line, grouping names by reason."""
    names_by_reason = defaultdict(list)
    for name, reason in errors.items():
        names_by_reason[reason].append(name)
    return "; ".join(
        f"{reason} ({', '.join(names)})" for reason, names in names_by_reason.items()
    )


def summarize_error(error: BaseException) -> str:
    """Return a one-line summary for the run report, since JVM errors include long stack traces."""
    first_lines = str(error).strip().splitlines()[:2]
    return f"{type(error).__name__}: {' '.join(first_lines)}"
