"""Regex rules for detecting credentials."""

from typing import NamedTuple


class SecretRule(NamedTuple):
    """A Java regex, which must not match the empty string, and the ``kind`` reported for its matches.

    A match whose capture ``group`` is shorter than ``min_length`` is dropped, and its text is not rescanned.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
# The publicly documented formats of common keys and tokens.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("bearer", r"(?<!\w)Bearer [A-Za-z0-9._~+/-]{20,}=*"),
    SecretRule("url_password", r"://[^\s:/@]++:[^\s/@]{4,}+@"),
    SecretRule(
        "github_token", r"(?<!\w)(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_\w{40,})"
    ),
    SecretRule("gitlab_token", r"(?<!\w)glpat-[\w-]{20,}"),
    SecretRule("google_key", r"(?<!\w)AIza[\w-]{35}"),
    SecretRule("slack_token", r"(?<!\w)xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe_key", r"(?<!\w)[rs]k_live_[A-Za-z0-9]{16,}"),
)
