import json
import re
from collections import Counter, defaultdict
from functools import cache

from tests.brute_force import ASSEMBLIES, group_by, is_number, upper
from tests.brute_force.variants import genomes, resolve

TRUE = ("true", "True", "TRUE", "1")
GUIDES = "guide RNA sequences"
DESIGNS = "MPRA sequence designs"


def split(line, delimiter):
    cells, pos = [], 0
    while True:
        cell = ""
        if line[pos : pos + 1] == '"':
            pos += 1
            while pos < len(line):
                if line[pos : pos + 2] == '""':
                    cell, pos = cell + '"', pos + 2
                elif line[pos] == '"':
                    pos += 1
                    break
                else:
                    cell, pos = cell + line[pos], pos + 1
        end = line.find(delimiter, pos)
        if end < 0:
            return [*cells, cell + line[pos:]]
        cells.append(cell + line[pos:end])
        pos = end + 1


def as_list(text):
    try:
        value = json.loads(text, parse_constant=int)
    except ValueError:
        return None
    return value if isinstance(value, list) else None


def is_whole(item):
    return type(item) is int and -(2**63) <= item < 2**63


def matches_type(text, kind):
    if kind == "integer":
        return bool(re.fullmatch("[+-]?[0-9]+", text)) and is_whole(int(text))
    if kind == "number":
        return is_number(text)
    if kind == "boolean":
        return text in (*TRUE, "false", "False", "FALSE", "0")
    return kind != "array" or as_list(text) is not None


class Table:
    def __init__(self, data, file, schema_name=None):
        self.file, self.id = file, file.file_id
        requested_schema = schema_name or (
            file.content_type if file.schema_name is None else file.schema_name
        )
        descriptors = [
            json.loads(s.descriptor_json)
            for s in data.table_schemas
            if s.schema_name == requested_schema
        ]
        self.schema = requested_schema if descriptors else None
        self.fields = descriptors[0]["fields"] if descriptors else []
        self.missing = descriptors[0]["missingValues"] if descriptors else [""]
        self.limit = file.max_errors if (file.max_errors or 0) >= 1 else 1000
        delimiter = "," if file.file_format == "csv" else "\t"
        self.rows = [
            (row_no, split(text, delimiter))
            for row_no, text in file.lines
            if text[:1] != "#"
        ]
        self.first = self.rows[0][0] if self.rows else None
        self.header_row, self.labels = None, []
        if self.rows and file.content_type == "fragments":
            self.labels = [f"field{i + 1}" for i in range(len(self.rows[0][1]))]
        elif self.rows:
            self.header_row, self.labels = self.rows.pop(0)
        self.filled = [(row_no, cells) for row_no, cells in self.rows if any(cells)]
        self.checked = [
            (row_no, field_no, field, cell)
            for row_no, cells in self.filled
            for field_no, (field, cell, _) in enumerate(
                zip(self.fields, cells, self.labels), 1
            )
        ]
        self.present = [
            record for record in self.checked if record[3] not in self.missing
        ]
        self.usable = [
            record
            for record in self.present
            if matches_type(record[3], record[2]["type"])
        ]

    def label_errors(self):
        if self.header_row is None:
            return
        for i in range(max(len(self.labels), len(self.fields))):
            label = self.labels[i] if i < len(self.labels) else None
            name = self.fields[i]["name"] if i < len(self.fields) else None
            if label is None:
                yield i + 1, "missing-label", label, name
            elif label == "":
                yield i + 1, "blank-label", label, name
            elif label in self.labels[:i]:
                yield i + 1, "duplicate-label", label, name
            elif name not in (None, label):
                yield i + 1, "incorrect-label", label, name

    def shape_errors(self, width=None):
        width = width or len(self.labels)
        for row_no, cells in self.rows:
            if not any(cells):
                yield row_no, None, "blank-row"
                continue
            yield from (
                (row_no, i + 1, "missing-cell") for i in range(len(cells), width)
            )
            yield from ((row_no, i + 1, "extra-cell") for i in range(width, len(cells)))

    def type_errors(self):
        for row_no, field_no, field, cell in self.present:
            if not matches_type(cell, field["type"]):
                yield row_no, field_no, field["name"], field["type"], cell

    def constraint_errors(self):
        for row_no, field_no, field, cell in self.checked:
            if cell in self.missing and field.get("constraints", {}).get("required"):
                yield row_no, field_no, "required", field[
                    "name"
                ], 'constraint "required" is "True"'
        for row_no, field_no, field, cell in self.usable:
            constraints = field.get("constraints", {})
            if "enum" in constraints and cell not in constraints["enum"]:
                yield row_no, field_no, "enum", field[
                    "name"
                ], f'constraint "enum" is "{constraints["enum"]}"'
            parse = int if field["type"] == "integer" else float
            if "minimum" in constraints and parse(cell) < constraints["minimum"]:
                yield row_no, field_no, "minimum", field[
                    "name"
                ], f'constraint "minimum" is "{constraints["minimum"]}"'

    def item_errors(self):
        for row_no, field_no, field, cell in self.usable:
            if "arrayItem" not in field:
                continue
            constraints = field["arrayItem"].get("constraints", {})
            expects_string = field["arrayItem"]["type"] == "string"
            for item_no, item in enumerate(as_list(cell), 1):
                if not (isinstance(item, str) if expects_string else is_whole(item)):
                    yield row_no, field_no, item_no, field["name"], "type"
                elif "enum" in constraints and str(item) not in constraints["enum"]:
                    yield row_no, field_no, item_no, field["name"], "enum"
                elif "minimum" in constraints and item < constraints["minimum"]:
                    yield row_no, field_no, item_no, field["name"], "minimum"

    def unique_errors(self):
        first_seen_row = {}
        for row_no, field_no, field, cell in self.usable:
            if (
                field.get("constraints", {}).get("unique")
                and first_seen_row.setdefault((field_no, cell), row_no) != row_no
            ):
                yield row_no, field_no, field["name"], cell, first_seen_row[
                    field_no, cell
                ]

    def values_by_row(self):
        rows = defaultdict(dict)
        for row_no, _, field, cell in self.usable:
            rows[row_no][field["name"]] = cell
        return rows

    def targeting_errors(self):
        if self.file.content_type not in (GUIDES, f"prime editing {GUIDES}"):
            return
        values = self.values_by_row()
        for row_no, _, flag_field, text in self.checked:
            if flag_field["name"] != "targeting" or text not in TRUE:
                continue
            for field_no, field in enumerate(self.fields, 1):
                name = field["name"]
                if name in ("guide_chr", "guide_start", "guide_end", "strand", "pam"):
                    cell = values[row_no].get(name)
                    if not cell or (field["type"] == "integer" and int(cell) == 0):
                        yield row_no, field_no, name, f"{name} is required when targeting is True"

    def columns(self):
        for i, label in enumerate(self.labels):
            values = [
                (row_no, cells[i]) for row_no, cells in self.filled if i < len(cells)
            ]
            values = [
                (row_no, cell) for row_no, cell in values if cell not in self.missing
            ]
            for data_type in ("integer", "number", "boolean", "array", "string"):
                mismatches = [
                    (row_no, cell)
                    for row_no, cell in values
                    if not matches_type(cell, data_type)
                ]
                if values and 10 * len(mismatches) <= len(values):
                    break
            yield i + 1, label, data_type, len(values), mismatches

    def extra_column_errors(self):
        if self.schema and len(self.labels) > len(self.fields):
            for field_no, label, data_type, _, mismatches in list(self.columns())[
                len(self.fields) :
            ]:
                yield from (
                    (row_no, field_no, label, data_type, cell)
                    for row_no, cell in mismatches
                )

    @cache
    def errors(self, is_strict=False):
        """Return (row, field, error type) tuples in file order, ignoring the error limit."""
        errors = [
            (0, False, field_no, error_type)
            for field_no, error_type, *_ in self.label_errors()
        ]
        width = len(self.labels)
        if is_strict and self.schema:
            extra_indices = range(len(self.fields), width if self.header_row else 0)
            errors += [(0, False, i + 1, "extra-label") for i in extra_indices]
            width = min(width, len(self.fields))
        errors += [
            (row_no, False, field_no or 0, error_type)
            for row_no, field_no, error_type in self.shape_errors(width)
        ]
        for check, sort_last, error_type in (
            (self.type_errors, False, "type-error"),
            (list if is_strict else self.extra_column_errors, False, "type-error"),
            (self.constraint_errors, False, "constraint-error"),
            (self.item_errors, False, "constraint-error"),
            (self.unique_errors, False, "unique-error"),
            (self.targeting_errors, True, "constraint-error"),
        ):
            errors += [
                (row_no, sort_last, field_no, error_type)
                for row_no, field_no, *_ in check()
            ]
        return [
            (row_no or None, field_no or None, error_type)
            for row_no, _, field_no, error_type in sorted(errors)
        ]

    def capped(self):
        return self.errors()[: self.limit]

    def loaded(self):
        invalid_rows = {row_no for row_no, *_ in self.errors()}
        for row_no, cells in self.rows:
            if not invalid_rows & {None, row_no}:
                yield row_no, *(
                    self.typed(field, cell) for field, cell in zip(self.fields, cells)
                )

    def typed(self, field, cell):
        if cell in self.missing:
            return None
        if field["type"] == "array" and "arrayItem" not in field:
            to_json = json.JSONEncoder(separators=(",", ":"), ensure_ascii=False).encode
            return [
                x if x is None or isinstance(x, str) else to_json(x)
                for x in as_list(cell)
            ]
        parsers = {
            "integer": int,
            "number": float,
            "boolean": TRUE.__contains__,
            "array": as_list,
        }
        return parsers.get(field["type"], str)(cell)


@cache
def tables(data):
    return [Table(data, file) for file in data.of_format("tsv", "csv")]


def _make_table_query(method, schema=None):
    return lambda data: (
        (table.id, *row)
        for table in tables(data)
        if schema in (None, table.schema)
        for row in method(table)
    )


tabular_label_errors = _make_table_query(Table.label_errors)
tabular_shape_errors = _make_table_query(Table.shape_errors)
tabular_type_errors = _make_table_query(Table.type_errors)
tabular_constraint_errors = _make_table_query(Table.constraint_errors)
tabular_array_item_errors = _make_table_query(Table.item_errors)
tabular_unique_errors = _make_table_query(Table.unique_errors)
guide_targeting_errors = _make_table_query(Table.targeting_errors)
tabular_extra_column_errors = _make_table_query(Table.extra_column_errors)
tabular_rows = _make_table_query(
    lambda table: ((row_no, cells, not any(cells)) for row_no, cells in table.rows)
)
tabular_inferred_types = _make_table_query(
    lambda table: ((*c[:4], len(c[4])) for c in table.columns())
)
tabular_errors_capped = _make_table_query(
    lambda table: ((rank, *e) for rank, e in enumerate(table.capped(), 1))
)
guide_library_load = _make_table_query(Table.loaded, GUIDES)
mpra_design_load = _make_table_query(Table.loaded, DESIGNS)


def tabular_headers(data):
    for table in tables(data):
        if table.first is not None:
            comment_count = sum(
                line_no < table.first for line_no, _ in table.file.lines
            )
            yield table.id, table.header_row, comment_count, table.labels


def tabular_strict_columns(data):
    for table in tables(data):
        rows = [(row_no, "extra-cell", cells) for row_no, cells in table.filled]
        if table.header_row:
            rows.append((None, "extra-label", table.labels))
        for row_no, error_type, cells in rows if table.schema else ():
            for i in range(len(table.fields), len(cells)):
                yield table.id, row_no, i + 1, error_type, cells[i]


def tabular_custom_row_rules(data):
    for table in tables(data):
        for row_no, row in (
            table.values_by_row().items() if table.schema == DESIGNS else ()
        ):
            if set(row.get("sequence", "")) - set("ACGT"):
                yield table.id, row_no, "sequence_alphabet", "sequence"
            if {"start", "end"} <= set(row) and int(row["end"]) <= int(row["start"]):
                yield table.id, row_no, "start_before_end", "end"
            positions = filter(is_whole, as_list(row.get("variant_pos", "[]")))
            if "sequence" in row and any(
                not 0 <= pos < len(row["sequence"]) for pos in positions
            ):
                yield table.id, row_no, "variant_pos_range", "variant_pos"
            array_fields = {"variant_class", "variant_pos", "SPDI", "allele"} & set(row)
            if len({len(as_list(row[name])) for name in array_fields}) > 1:
                yield table.id, row_no, "list_lengths", "allele"


def tabular_error_summary(data):
    for table in tables(data):
        for error_type, errors in group_by(
            table.capped(), lambda error: error[2]
        ).items():
            yield table.id, error_type, len(errors), [error[:2] for error in errors[:2]]


def tabular_strict_file_check(data):
    return tabular_file_check(data, is_strict=True)


def tabular_file_check(data, is_strict=False):
    for table in tables(data):
        errors = table.errors(is_strict)[: table.limit]
        error_types = sorted({error_type for *_, error_type in errors})
        yield table.id, table.schema, table.limit, len(
            errors
        ), error_types, not errors, len(table.rows)


def schema_change_impact(data):
    impacts = ("still valid", "newly invalid", "newly valid", "still invalid")
    for table in tables(data):
        if table.schema == GUIDES:
            errors_before = len(table.errors())
            errors_after = len(Table(data, table.file, "guide_strict").errors())
            yield table.id, errors_before, errors_after, impacts[
                2 * bool(errors_before) + bool(errors_after)
            ]


def _group_cells_by_field(data):
    """Group cells by declared field as (file ID, text, is missing, has type error, violates constraint)."""
    cells = defaultdict(list)
    for table in tables(data):
        type_errors = {error[:2] for error in table.type_errors()}
        violations = {error[:2] for error in table.constraint_errors()}
        for row_no, field_no, field, cell in table.checked:
            record = (
                table.id,
                cell,
                cell in table.missing,
                (row_no, field_no) in type_errors,
                (row_no, field_no) in violations,
            )
            cells[table.schema, field_no, field["name"]].append(record)
    return cells


def tabular_field_quality(data):
    cells_by_field = _group_cells_by_field(data)
    for schema in data.table_schemas:
        for field_no, field in enumerate(
            json.loads(schema.descriptor_json)["fields"], 1
        ):
            key = (schema.schema_name, field_no, field["name"])
            cells = cells_by_field[key]
            counts = (sum(cell[k] for cell in cells) for k in (2, 3, 4))
            yield *key, len(cells), *counts, len({c[0] for c in cells if c[3] or c[4]})


def tabular_top_bad_values(data):
    for (schema, field_no, name), cells in _group_cells_by_field(data).items():
        invalid_cells = [cell for cell in cells if cell[3] or cell[4]]
        counts = Counter(cell[1] for cell in invalid_cells)
        for rank, text in enumerate(
            sorted(counts, key=lambda t: (-counts[t], t))[:5], 1
        ):
            yield schema, field_no, rank, name, text, counts[text], len(
                {c[0] for c in invalid_cells if c[1] == text}
            )


def column_cardinality(data):
    for key, cells in _group_cells_by_field(data).items():
        if values := [cell[1] for cell in cells if not cell[2]]:
            yield *key, len(values), len(set(values))


def guide_spacer_reference_check(data):
    assemblies = {file.file_id: file.assembly for file in data.files}
    for (
        file_id,
        row_no,
        name,
        spacer,
        targeting,
        _,
        chrom,
        start,
        end,
        strand,
        *_,
    ) in guide_library_load(data):
        assembly = assemblies[file_id]
        if not targeting or assembly not in ASSEMBLIES:
            continue
        sequence = genomes(data)[assembly].get(resolve(data, assembly, chrom))
        if sequence is None:
            outcome = "unknown contig"
        elif None in (start, end) or not start < end <= len(sequence.bases):
            outcome = "bad range"
        elif end - start != len(spacer):
            outcome = "length differs"
        else:
            ref_bases = sequence.bases[start:end]
            if strand == "-":
                ref_bases = ref_bases[::-1].translate(str.maketrans("ATCG", "TAGC"))
            outcome = "match" if ref_bases == upper(spacer) else "mismatch"
        yield file_id, row_no, name, outcome
