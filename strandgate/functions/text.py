"""SQL expressions for the lines, names, paths and timestamps in submissions."""

from string import ascii_lowercase, ascii_uppercase

from strandgate.functions.sql import matches

_ISO_TIMESTAMP = r"(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)"


def strip_trailing_cr(line: str) -> str:
    """Strip one trailing CR so that LF and CRLF files are handled identically."""
    return rf"IF(endswith({line}, '\r'), left({line}, length({line}) - 1), {line})"


def line_length(line: str) -> str:
    """Count the code points in a line, excluding one trailing CR."""
    return rf"(length({line}) - IF(endswith({line}, '\r'), 1, 0))"


def sequence_name(header: str) -> str:
    """Extract the name between '>' and the first space or tab of a FASTA header."""
    return rf"substring(substring_index(substring_index({header}, ' ', 1), '\t', 1), 2)"


def ascii_upper(text: str) -> str:
    """Uppercase ASCII letters only, which preserves the string length."""
    return (
        f"IF({text} RLIKE '[a-z]', "
        f"translate({text}, '{ascii_lowercase}', '{ascii_uppercase}'), {text})"
    )


def reverse_complement(bases: str) -> str:
    """Return the uppercase reverse complement. Only A, C, G and T are complemented."""
    return f"reverse(translate({ascii_upper(bases)}, 'ACGT', 'TGCA'))"


def format_nullable(value: str) -> str:
    """Format a value for messages, rendering null as 'None'."""
    return f"coalesce({value}, 'None')"


def storage_path(uri: str) -> str:
    """Convert an S3 URI to the object's storage path."""
    return f"replace({uri}, 's3://', '/')"


def base_name(path: str) -> str:
    """Return the part of a path after the last slash."""
    return f"substring_index({path}, '/', -1)"


def reference_link(accession: str) -> str:
    """Build the link that identifies an entry in other entries' reference_files."""
    return f"concat('/reference-files/', {accession}, '/')"


def parse_iso_timestamp(text: str) -> str:
    """Parse a full ISO-8601 timestamp with Z or a UTC offset; return null for anything else.

    The offset is applied separately because Spark's cast only supports offsets up to 18 hours.
    """
    local_time = f"left({text}, length({text}) - 6)"
    offset_minutes = f"int(substring({text}, -5, 2)) * 60 + int(right({text}, 2))"
    sign = f"IF(substring({text}, -6, 1) = '+', -1, 1)"
    return f"""CASE
        WHEN NOT {matches(text, _ISO_TIMESTAMP)} THEN NULL
        WHEN endswith({text}, 'Z') THEN try_cast({text} AS TIMESTAMP_LTZ)
        ELSE timestamp_micros(
            unix_micros(try_cast(concat({local_time}, 'Z') AS TIMESTAMP_LTZ))
            + {sign} * ({offset_minutes}) * 60000000L)
    END"""
