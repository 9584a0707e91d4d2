"""Generate synthetic PII examples and hard negatives, since no real labelled data is available."""

import random
import re
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_EXAMPLE_SCHEMA = "doc_id long, text string, spans array<struct<start long, end long>>"

# In the templates below, the placeholder `<d4>` expands to four random characters of alphabet `d`.
_ALPHABETS = {
    "d": string.digits,
    "n": "123456789",
    "x": "0123456789abcdef",
    "l": string.ascii_lowercase,
    "u": string.ascii_uppercase + string.digits,
    "a": string.ascii_letters + string.digits,
}
# Groups of PII formats, each paired with the prefixes that may precede it; "" means no prefix.
_PII_TEMPLATES = (
    (
        (
            "<d16>",
            "3<d14>",
            "<d4> <d4> <d4> <d4>",
            "<d4>-<d4>-<d4>-<d4>",
            "<d4> <d6> <d5>",
        ),
        ("", "", "card ", "card number: ", "Visa ", "account "),
    ),
    (
        (
            "(<d3>) <d3>-<d4>",
            "<d3>-<d3>-<d4>",
            "<d3>.<d3>.<d4>",
            "0<n1> <d2> <d2> <d2> <d2>",
        ),
        ("", "phone: ", "call ", "Tel. ", "fax "),
    ),
    (("+<n1> (<d3>) <d3>-<d4>", "+<n2> <d3> <d7>", "+<n2>/<d3>/<d6>"), ("", "mobile ")),
    (
        ("<d10>", "<d3>-<d4>", "0<d3> <d7>", "<d3> <d3> <d4>"),
        ("phone: ", "call ", "mobile "),
    ),
    (
        ("<l4>.<d2>@<l5>.org", "<l6>@mail.example.com", "1<d2>.<n2>.<d1>.1<d2>"),
        ("", "from "),
    ),
    (("<l5>.<l6> [at] <l7> [dot] com", "<l6>(at)<l5>.org"), ("", "mail ", "contact: ")),
    (
        ("<x4>:<x4>:<x4>:<x4>:<x4>:<x4>:<x4>:<x4>", "2001:<x3>::<x4>:<x2>"),
        ("", "from "),
    ),
    (("<d3>-<d2>-<d4>",), ("", "SSN ", "social security no. ")),
    (
        ("<x40>", "<x32>", "<x64>", "<a24>", "<a40>", "<u20>", "<l3>_<a36>"),
        ('token = "', "api_key=", "secret: ", "password '", "Bearer ", 'auth: "'),
    ),
    (("<a32>", "<a44>", "<l3>_<a36>", "<l2>-<a40>"), ("",)),
)
# Hard negatives: formats that resemble PII but do not identify anyone.
_NON_PII_TEMPLATES = (
    (
        (
            "20<d2>-0<n1>-1<d1>",
            "1<d1>/0<n1>/19<d2>",
            "2<d1>.0<n1>.20<d2>",
            "19<d2>-20<d2>",
        ),
        ("", "date: "),
    ),
    (
        (
            "20<d2>-0<n1>-2<d1> 1<d1>:3<d1>:0<d1>",
            "1<d1>:4<d1>:2<d1>",
            "1<d9>",
            "1<d12>",
        ),
        ("", "time "),
    ),
    (("19<d2> 19<d2> 20<d2> 20<d2>", "<n2> <n2> <n3> <n1> <n2> <n3> <n2>"), ("",)),
    (
        (
            "<n1> <d3> <d3>",
            "<n2>.<d3>.<d3>",
            "<n1>.<d8>",
            "0.<d15>",
            "<n5>.<d2>",
            "<n7>",
        ),
        ("", "total "),
    ),
    (("978-<d1>-<d3>-<d5>-<d1>", "978<d10>"), ("", "ISBN ")),
    (("<n1>.<d1>.<d5>", "<n2>.0.<d4>.<d3>"), ("", "version ", "build ")),
    (
        ("<d10>", "<d16>", "<d3>-<d7>-<d7>"),
        ("order #", "invoice ", "tracking ", "/item/"),
    ),
    (("<x40>", "<x32>", "<x64>"), ("", "commit ", "checksum: ", "sha = ", "/blob/")),
    (
        (
            "<x8>-<x4>-<x4>-<x4>-<x12>",
            "<l22>",
            "<l30>",
            "<l7>-<l5>-<l6>-20<d2>",
            "<l9>_<l11>",
        ),
        ("",),
    ),
)
_PUNCTUATION = ("", "", "", "", ".", ",", ";", "!!", "***", "###")


def generate_synthetic_examples(
    spark: SparkSession, num_examples: int = 20_000
) -> DataFrame:
    """Deterministically generate `num_examples` documents labelled with their PII `spans`."""
    schema = to_arrow_schema(StructType.fromDDL(_EXAMPLE_SCHEMA))

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                list(map(_generate_example, batch["id"].to_pylist())), schema
            )

    return spark.range(num_examples).mapInArrow(generate_batches, _EXAMPLE_SCHEMA)


def _generate_example(number: int) -> dict:
    rng = random.Random(number)

    def render_template(template: str) -> str:
        def expand_placeholder(match: re.Match) -> str:
            return "".join(rng.choices(_ALPHABETS[match[1]], k=int(match[2])))

        return re.sub(r"<(\w)([0-9]+)>", expand_placeholder, template)

    def generate_filler() -> str:
        lengths = rng.choices(range(1, 10), k=rng.randrange(6))
        return "".join(
            render_template(f"<l{length}>{rng.choice(_PUNCTUATION)} ")
            for length in lengths
        )

    text, spans = "", []
    for _ in range(rng.randint(1, 3)):
        is_pii = rng.random() < 0.5
        formats, prefixes = rng.choice(_PII_TEMPLATES if is_pii else _NON_PII_TEMPLATES)
        prefix = rng.choice(prefixes)
        value = render_template(rng.choice(formats))
        text += generate_filler() + prefix
        if is_pii:
            spans.append({"start": len(text), "end": len(text) + len(value)})
        closing_quote = prefix[-1] if prefix.endswith(("'", '"')) else ""
        text += f"{value}{closing_quote}{rng.choice(_PUNCTUATION)} "
    text += generate_filler()
    return {
        "doc_id": number,
        "text": text.upper() if rng.random() < 0.1 else text,
        "spans": spans,
    }
