"""Validate PDF bytes and extract text from uncompressed PDFs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from filinglake.functions.text import column

# Anything shorter is an error page or a stub.
MIN_PDF_BYTES = 100

# Maximum characters per chunk of filing text sent to a model.
MAX_CHUNK_CHARS = 4000

# PDF string escapes that do not simply decode to the escaped character. An escaped line break is a line continuation.
_ESCAPES = {
    r"\n": "\n",
    r"\r": "\r",
    r"\t": "\t",
    r"\b": "\b",
    r"\f": "\f",
    "\\\n": "",
    "\\\r": "",
    "\\\r\n": "",
}

# Matches a literal string operand of the Tj operator. Inner parentheses must be escaped or balanced.
_TJ_TEXT_PATTERN = r"(?s)\(((?:[^()\\]++|\\.|\((?:[^()\\]++|\\.)*+\))*+)\)\s*+Tj"

# Matches content that requires a PDF library: encoded streams, encryption, scanned images and other text operators.
_UNSUPPORTED_TEXT_PATTERN = (
    r"""(?=[/\])>])(?:/(?:Filter|Encrypt|Image)\b|[\])>]\s*+(?:TJ|['"]\s)|>\s*+Tj)"""
)


def has_header(payload: Column | str) -> Column:
    """Check whether the payload starts with the PDF magic bytes."""
    return F.substring(payload, 1, 5) == F.lit(b"%PDF-")


def has_trailer(payload: Column | str) -> Column:
    """Check whether the payload contains the PDF EOF marker."""
    return F.contains(column(payload), F.lit(b"%%EOF"))


def is_complete(payload: Column | str) -> Column:
    """Check for both the PDF header and the EOF marker, to detect truncated files."""
    return has_header(payload) & has_trailer(payload)


def extract_tj_text(payload: Column | str) -> Column:
    """Extract the Tj operator's strings, decoded as Latin-1 and unescaped, each followed by a newline."""
    lines = F.regexp_extract_all(
        F.decode(payload, "ISO-8859-1"), F.lit(_TJ_TEXT_PATTERN)
    )
    return F.array_join(F.array_append(F.transform(lines, _unescape), ""), "\n")


def may_have_unextracted_text(payload: Column | str) -> Column:
    """Check whether the PDF may contain text that ``extract_tj_text`` cannot extract."""
    content = F.decode(payload, "ISO-8859-1")
    return content.rlike(_UNSUPPORTED_TEXT_PATTERN) & F.regexp_replace(
        content, _TJ_TEXT_PATTERN, " "
    ).rlike(_UNSUPPORTED_TEXT_PATTERN)


def prose(payload: Column | str) -> Column:
    """Extract the PDF's text, one line per text operator, or return null if extraction may be incomplete."""
    return F.when(
        ~may_have_unextracted_text(payload),
        F.rtrim(extract_tj_text(payload), F.lit("\n")),
    )


def chunk_text(text: Column | str, limit: int = MAX_CHUNK_CHARS) -> Column:
    """Split text into chunks of at most ``limit`` characters, breaking after each chunk's last newline, if any."""
    if limit < 1:
        raise ValueError(f"a passage must hold at least one character, not {limit}")
    chunks = F.regexp_extract_all(
        text, F.lit(rf"(?s).{{0,{limit - 1}}}\n|.{{1,{limit}}}+"), 0
    )
    return F.when(F.octet_length(text).between(1, limit), F.array(text)).otherwise(
        chunks
    )


def _unescape(string: Column) -> Column:
    escape_map = F.create_map(
        *(F.lit(text) for pair in _ESCAPES.items() for text in pair)
    )

    def decode_token(token: Column) -> Column:
        octal = F.when(
            token.rlike(r"^\\[0-7]"),
            F.char(F.conv(F.substr(token, F.lit(2)), 8, 10).cast("int")),
        )
        decoded = F.coalesce(
            F.try_element_at(escape_map, token), octal, F.substr(token, F.lit(2))
        )
        return F.when(token.startswith("\\"), decoded).otherwise(token)

    tokens = F.regexp_extract_all(
        string, F.lit(r"(?s)\\(?:[0-7]{1,3}|\r\n|.)|[^\\]++"), 0
    )
    return F.when(
        string.contains("\\"), F.array_join(F.transform(tokens, decode_token), "")
    ).otherwise(string)
