"""The ways in which the library refuses to go on."""


class YearbookError(Exception):
    """Base class of every deliberate refusal."""


class ConfigurationError(YearbookError):
    """The session or the settings don't allow the job to run."""


class LimitError(YearbookError):
    """A result is larger than its bound. It is refused rather than truncated."""


class ConvergenceError(YearbookError):
    """An iteration didn't settle. Its last state is not passed off as a result."""


class MartError(YearbookError):
    """A mart can't be built without guessing or merging values."""


class FormulaError(MartError):
    """A derived metric's formula is not plain arithmetic over known columns."""


class StoreError(YearbookError):
    """Data can't be written to a store as given."""
