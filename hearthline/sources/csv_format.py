"""Shared CSV reader and writer options: RFC 4180 with a header row."""

WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Additional write options for `.csv.gz` files. Readers infer the codec from the file extension.
GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

# Fail if the header doesn't match the schema or a value can't be parsed as its column type.
READ_OPTIONS = {
    "header": True,
    "escape": '"',
    "enforceSchema": False,
    "mode": "FAILFAST",
}

# For files written with WRITE_OPTIONS. Quoted line breaks are preserved, and a null sentinel that
# never occurs in the data keeps quoted empty strings distinct from nulls.
READ_BACK_OPTIONS = {**READ_OPTIONS, "multiLine": True, "nullValue": "\0"}


def download_options(multiline: bool = False) -> dict:
    """Return read options for external files, where empty fields are null even when quoted."""
    return {**READ_OPTIONS, "multiLine": multiline}
