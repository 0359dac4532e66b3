"""Secret detection rules, and matching of a rule against a batch of texts within a task."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import astuple, dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class SecretRule:
    """A regex rule for one ``kind`` of secret: a capture ``group`` of ``pattern`` with ``min_length`` or more characters.

    Matches are leftmost and non-overlapping. A match that is too short is discarded but still consumes its text. Case
    folding and character classes are ASCII-only. The pattern must be valid in both Python and RE2, so lookaround is not
    supported. A finding spans only the secret or, with ``whole_match``, the full match (e.g. including the key name).
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule definition changes."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"

    def spans(self, texts: pa.Array) -> Iterator[tuple[int, int, int]]:
        """Yield the row index, start and exclusive end of each finding, with offsets in code points.

        An RE2 prefilter drops non-matching texts (nearly all) in linear time. Only the rest are searched in Python.
        """
        pattern = re.compile(self.pattern, re.ASCII)
        has_match = pc.match_substring_regex(texts, self.pattern).to_numpy(
            zero_copy_only=False
        )
        for row in np.flatnonzero(has_match).tolist():
            for match in pattern.finditer(texts[row].as_py()):
                start, end = match.span(self.group)
                if end - start >= self.min_length:
                    yield row, *match.span(0 if self.whole_match else self.group)


# Values assigned to sensitive key names, cloud access key ids, and long hex strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Credentials in standard formats: PEM, JSON Web Tokens, URLs and HTTP headers.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,16}PRIVATE KEY-----(?:[^-]|-[^-])+-----END [A-Z ]{0,32}-----",
    ),
    SecretRule(
        "web_token", r"(?:^|[^\w-])(eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{16,})", group=1
    ),
    SecretRule("url_password", r"://[^\s:/@]+:([^\s:/@]+)@[A-Za-z0-9]", group=1),
    SecretRule(
        "authorization",
        r"(?i)authorization:\x20*(?:bearer|basic)\x20+([\w.~+/=-]+)",
        group=1,
        min_length=16,
    ),
)

DEFAULT_RULES = (*BASE_RULES, *FORMAT_RULES)

# Listings include the key name in an assignment's span, whereas redaction must preserve the name.
LISTING_RULES = (
    *(replace(rule, whole_match=bool(rule.group)) for rule in BASE_RULES),
    *FORMAT_RULES,
)
