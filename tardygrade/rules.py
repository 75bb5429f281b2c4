"""Portfolio configuration that cannot be inferred from the data."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from tardygrade.functions.billing import DAYS_TO_DEFAULT, PUBLIC_PROVIDERS
from tardygrade.functions.delimited import Dialect


@dataclass(frozen=True)
class Rules:
    """Rules for labelling charges and parsing raw files. They are saved with the model.

    Attributes:
        days_to_default: Minimum number of days past due for a charge to count as a default.
        providers: The e-mail domains that count as public.
        date_format: A Spark datetime pattern for dates in raw files, if not ``yyyy-MM-dd``.
        missing_tokens: Additional raw field values to treat as null.
    """

    days_to_default: int = DAYS_TO_DEFAULT
    providers: tuple[str, ...] = PUBLIC_PROVIDERS
    date_format: str | None = None
    missing_tokens: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        for name in ("providers", "missing_tokens"):
            object.__setattr__(self, name, tuple(getattr(self, name)))

    @property
    def dialect(self) -> Dialect:
        """The CSV dialect of the raw input files."""
        return Dialect(
            ";", True, date_format=self.date_format, also_missing=self.missing_tokens
        )

    def to_json(self) -> str:
        """Serialize the rules to a JSON string."""
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> Rules:
        """Deserialize rules from a JSON string produced by ``to_json``."""
        return cls(**json.loads(text))
