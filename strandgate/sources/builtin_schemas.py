"""The archive's built-in table schemas, used when the inputs provide no table_schemas.

They follow the Table Schema format: the fields in column order, and the strings that represent
missing values.
"""


def _fields(names: str, type_name: str = "string", **constraints) -> list[dict]:
    rules = {"constraints": constraints} if constraints else {}
    return [{"name": name, "type": type_name, **rules} for name in names.split()]


def _array_field(name: str, item_type: str, **constraints) -> list[dict]:
    rules = {"constraints": constraints} if constraints else {}
    return [{"name": name, "type": "array", "arrayItem": {"type": item_type, **rules}}]


def _build_schema(missing_values: list[str], *groups: list[dict]) -> dict:
    return {
        "fields": [field for group in groups for field in group],
        "missingValues": missing_values,
    }


_GUIDE_TYPES = [
    "safe-targeting",
    "non-targeting",
    "targeting",
    "positive control",
    "negative control",
    "variant",
]
_DESIGN_CLASSES = [
    "test",
    "variant positive control",
    "variant negative control",
    "element active control",
    "element inactive control",
]
_GUIDE = (
    _fields("guide_id spacer", required=True)
    + _fields("targeting", "boolean", required=True)
    + _fields("type", required=True, enum=_GUIDE_TYPES)
    + _fields("guide_chr")
    + _fields("guide_start guide_end", "integer", minimum=0)
    + _fields("strand", enum=["+", "-"])
    + _fields("pam")
)
_GUIDE_TARGET = (
    _fields("genomic_element intended_target_name intended_target_chr")
    + _fields("intended_target_start intended_target_end", "integer", minimum=0)
    + _fields("putative_target_genes", "array")
    + _fields("reporter imperfect")
)

DESCRIPTORS = {
    "guide RNA sequences": _build_schema(["NaN", ""], _GUIDE, _GUIDE_TARGET),
    "prime editing guide RNA sequences": _build_schema(
        ["NaN", ""],
        _GUIDE,
        _fields("primer_binding_sequence", required=True),
        _fields(
            "primer_binding_start primer_binding_end",
            "integer",
            required=True,
            minimum=0,
        ),
        _fields("rt_template_sequence peg_sequence", required=True),
        _GUIDE_TARGET,
    ),
    "MPRA sequence designs": _build_schema(
        ["NA", ""],
        _fields("name sequence", required=True),
        _fields(
            "category",
            required=True,
            enum=["variant", "element", "synthetic", "scrambled"],
        ),
        _fields("class", required=True, enum=_DESIGN_CLASSES),
        _fields("source ref chr"),
        _fields("start", "integer", minimum=0),
        _fields("end", "integer", minimum=1),
        _fields("strand", enum=["+", "-"]),
        _array_field("variant_class", "string", enum=["SNV", "indel"]),
        _array_field("variant_pos", "integer", minimum=0),
        _array_field("SPDI", "string"),
        _array_field("allele", "string", enum=["ref", "alt"]),
        _fields("info"),
    ),
    "reporter elements": _build_schema(
        ["NA", ""],
        _fields("oligo_name"),
        _fields(
            "log2FoldChange inputCount outputCount minusLog10PValue minusLog10QValue",
            "number",
        ),
    ),
    "reporter experiment": _build_schema(
        ["NA", ""],
        _fields("replicate oligo_name"),
        _fields("dna_counts rna_counts", "integer", minimum=0),
        _fields("dna_normalized rna_normalized log2FoldChange", "number"),
        _fields("n_bc", "integer", minimum=0),
    ),
    "reporter variants": _build_schema(
        ["NA", ""],
        _fields("variant_id"),
        _fields(
            """log2FoldChange inputCountRef outputCountRef inputCountAlt outputCountAlt
            minusLog10PValue minusLog10QValue postProbEffect CI_lower_95 CI_upper_95""",
            "number",
        ),
        _fields("variantPos", "integer"),
        _fields("refAllele altAllele"),
    ),
    "element_quant": _build_schema(
        ["NA"],
        _fields("chrom"),
        _fields("chromStart", "integer", minimum=0),
        _fields("chromEnd", "integer", minimum=1),
        _fields("name", unique=True),
        _fields("EffectSize", "number"),
        _fields("strandPerturbationTarget", enum=["+", "-", "."]),
        _fields("PerturbationTargetID chrTSS"),
        _fields("startTSS", "integer", minimum=0),
        _fields("endTSS", "integer", minimum=1),
        _fields("strandGene", enum=["+", "-", "."]),
        _fields(
            "EffectSize95ConfidenceIntervalLow EffectSize95ConfidenceIntervalHigh",
            "number",
        ),
        _fields("measuredGeneSymbol measuredEnsemblID guideSpacerSeq guideSeq"),
        _fields("Significant", "boolean"),
        _fields(
            "pValue pValueAdjusted PowerAtEffectSize10 PowerAtEffectSize25 PowerAtEffectSize50",
            "number",
        ),
        _fields("ValidConnection", "boolean"),
        _fields("Notes"),
    ),
}
