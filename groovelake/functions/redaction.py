"""Redaction of credentials and PII in free text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from groovelake.functions import ColumnOrName, column

# Keywords that precede a secret, as in `password=...` or `"token": "..."`. Each group is one regex pass.
SECRET_KEYWORDS = (
    ("password", "pwd", "passwd", "pass"),
    ("api_key", "apikey", "key"),
    ("token", "access_token", "refresh_token"),
    ("secret", "client_secret"),
    ("cookie", "session"),
)
_ASSIGNED_VALUE = r"""["']?\s*+[:=]\s*+["']?[^\s"']+"""

# The JVM's \b counts accented letters as word characters, whereas \w is ASCII only.
_WORD_BOUNDARY = r"(?:(?<=\w)(?!\w)|(?<!\w)(?=\w))"
_EMAIL_LOCAL_CHAR = r"[A-Za-z0-9._%+-]"
# If no address matches at the first word boundary in a run of local-part characters, none matches later in that run.
# Trying only that boundary keeps matching linear-time on very long lines. Group 1 captures the skipped prefix.
_EMAIL_START_BOUNDARY = rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR}))(?={_EMAIL_LOCAL_CHAR}++@)((?>{_EMAIL_LOCAL_CHAR}*?{_WORD_BOUNDARY}))"

# Regex patterns and their replacements, in the order they are applied.
SECRET_MASKS = {
    f"(?i)(?:{'|'.join(keywords)}){_ASSIGNED_VALUE}": "***REDACTED***"
    for keywords in SECRET_KEYWORDS
}
EMAIL_MASKS = {
    rf"{_EMAIL_START_BOUNDARY}{_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9.-]+\.[A-Z|a-z]{{2,}}{_WORD_BOUNDARY}": "$1***EMAIL***"
}
NUMBER_MASKS = {
    r"(?<!\w)\d{3}-\d{2}-\d{4}(?!\w)": "***SSN***",
    r"(?<!\w)\d{16}(?!\w)": "***CARD***",
}


def redact(text: ColumnOrName) -> Column:
    """Mask secrets, email addresses, social security numbers and card numbers in `text`."""
    original = masked = column(text)
    # Most lines have nothing to mask, so use a cheap precheck to skip the more expensive regexes.
    for precheck, masks in (
        (original.contains(":") | original.contains("="), SECRET_MASKS),
        (original.contains("@"), EMAIL_MASKS),
        (original.rlike(r"\d{4}"), NUMBER_MASKS),
    ):
        replaced = masked
        for pattern, mask in masks.items():
            replaced = F.regexp_replace(replaced, pattern, mask)
        masked = F.when(precheck, replaced).otherwise(masked)
    return masked
