"""Custom exceptions raised by jobs, and error summaries for logging."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError


class LoadRefused(RuntimeError):
    """The data failed a check that must pass before tables are published."""


class NotFound(KeyError):
    """A table, collection or rule with the given name does not exist."""

    def __str__(self) -> str:
        return self.args[0]


class ConcurrentChange(RuntimeError):
    """Another job changed the same table while this one was running."""


def summarize_error(error: BaseException) -> str:
    """Return the first line of an error message, without the query plan or stack trace that Spark appends."""
    message = (
        str(error.java_exception) if isinstance(error, Py4JJavaError) else str(error)
    )
    return message.strip().partition("\n")[0] or type(error).__name__
