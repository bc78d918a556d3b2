"""Load untrusted YAML as plain dicts, lists, strings and integers.

PyYAML does the parsing, but its loaders reject unknown tags, recurse once per nesting level and
convert every scalar, so one malformed value or deeply nested document can crash a worker. This
module builds the values from parser events instead, and converts only integers.
"""

import re
from collections.abc import Container, Iterable
from typing import NamedTuple

try:
    import yaml
except ImportError:
    yaml = None

_CORE_TAG_PREFIX = "tag:yaml.org,2002:"
_SCALAR_TAGS = {
    _CORE_TAG_PREFIX + name
    for name in ("str", "int", "float", "bool", "null", "timestamp")
}
# In any base, an integer with more than 64 digits after its leading zeros exceeds 64 bits.
_INT64_OVERFLOW_PATTERN = re.compile(r"[+-]?+(?:0[bx])?+[0:]*+.{65}")


class Other(NamedTuple):
    """The source text of a value that is not a string, 64-bit integer, null, list or mapping."""

    written: str


_MERGE_KEY = Other("<<")
_RECURSIVE_ALIAS = Other("*")


def require_parser() -> None:
    """Fail fast if PyYAML is not installed."""
    if yaml is None:
        raise ImportError("checking sequencing-spec documents needs the PyYAML package")


class _TextReader:
    """A file-like adapter that feeds text chunks to the parser."""

    def __init__(self, chunks: Iterable[str]):
        self._texts = filter(None, chunks)

    def read(self, size: int = -1) -> str:
        return next(self._texts, "")


def load_plain_yaml(chunks: Iterable[str], allowed_keys: Container[str]):
    """Parse one document from ``chunks``. Custom tags are ignored; duplicate keys keep the last value.

    Mappings keep only ``allowed_keys``. Raises ValueError unless the input is exactly one valid document.
    """
    try:
        loader = getattr(yaml, "CSafeLoader", yaml.SafeLoader)(_TextReader(chunks))
        documents = _build_nodes(loader, allowed_keys)
    except yaml.YAMLError as error:
        raise ValueError(f"invalid YAML: {' '.join(str(error).split())}") from error
    if len(documents) != 1:
        raise ValueError(f"expected one YAML document, found {len(documents)}")
    return documents[0]


def _build_nodes(loader, allowed_keys: Container[str]) -> list:
    anchors, stack, items = {}, [], []
    for event in iter(loader.get_event, None):
        if isinstance(event, yaml.ScalarEvent):
            anchors[event.anchor] = _parse_scalar(loader, event)
            items.append(anchors[event.anchor])
        elif isinstance(event, yaml.AliasEvent):
            if event.anchor not in anchors:
                raise ValueError(
                    f"invalid YAML: the alias {event.anchor} names no anchor"
                )
            items.append(anchors[event.anchor])
        elif isinstance(event, yaml.CollectionStartEvent):
            anchors[event.anchor] = _RECURSIVE_ALIAS
            stack.append((event.anchor, items))
            items = []
        elif isinstance(event, yaml.CollectionEndEvent):
            value = (
                _build_mapping(items, allowed_keys)
                if isinstance(event, yaml.MappingEndEvent)
                else items
            )
            anchor, items = stack.pop()
            anchors[anchor] = value
            items.append(value)
    return items


def _parse_scalar(loader, event):
    tag = event.tag
    if tag not in _SCALAR_TAGS:
        tag = loader.resolve(yaml.ScalarNode, event.value, (not event.style, False))
    match tag.removeprefix(_CORE_TAG_PREFIX):
        case "null":
            return None
        case "int" if not _INT64_OVERFLOW_PATTERN.match(event.value.replace("_", "")):
            return _parse_integer(loader, event.value)
        case "int" | "float" | "bool" | "timestamp" | "merge":
            return Other(event.value)
    return event.value


def _parse_integer(loader, raw_text: str) -> int | Other:
    try:
        value = loader.construct_yaml_int(
            yaml.ScalarNode(_CORE_TAG_PREFIX + "int", raw_text)
        )
    except (ValueError, IndexError):
        return Other(raw_text)
    return value if -(2**63) <= value < 2**63 else Other(raw_text)


def _build_mapping(items: list, allowed_keys: Container[str]) -> dict:
    merged, explicit = {}, {}
    for key, value in zip(items[::2], items[1::2]):
        if isinstance(key, str) and key in allowed_keys:
            explicit[key] = value
        elif key == _MERGE_KEY:
            for source in reversed(value) if isinstance(value, list) else [value]:
                if not isinstance(source, dict):
                    raise ValueError("invalid YAML: only mappings can be merged")
                merged |= source
    return merged | explicit
