"""Finding and masking personal data. Every address, number and key here is made up."""

import random
import re
from hashlib import sha256

from pyspark.sql import functions as F

from rxmill.llm import queries
from rxmill.llm.personal_data import find_personal_data, mask_personal_data
from rxmill.llm.tables import DOCUMENTS
from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_no_python_or_shuffle,
    make_documents_df,
)
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import make_records, write_table

MASKING_CASES = {
    "😀 mail a.b@example.org, or 10.0.0.255.": "😀 mail [EMAIL], or [IP].",
    "not 10.0.0.256 or 4111 1111 1111 1112": None,
    "order version 1.2.3.4 by 4111-1111-1111-1111": "order version [IP] by [CARD]",
    "call +1 (202) 555-0143 now": "call [PHONE] now",
    "overlap +4222222222222 and 4222222222222@example.org!": "overlap [PHONE] and [EMAIL]!",
    "IBAN GB82 WEST 1234 5698 7654 32 ok": "IBAN [IBAN] ok",
    "IBAN GB83 WEST 1234 5698 7654 32 ok": None,
    "routing 123456780": "routing [ROUTING_NUMBER]",
    "routing 123456781": None,
    "room 123456780": None,
    "holds 219-09-9999": "holds [SSN]",
    "invoice 219-09-9999": None,
    "Tel: (202) 555-0143": "Tel: [LOCAL_PHONE]",
    "seats 202-555-0143": None,
    "NPI 1234567893, DEA AB1234563": "NPI [NPI], DEA [DEA_NUMBER]",
    "NPI 1234567890, DEA AB1234567": None,
    "born on 1980-02-29": "born on [BIRTH_DATE]",
    "met on 1980-02-29 at 10:20:30": None,
    "at 2001:db8::ff00:42 today": "at [IPV6] today",
    "MAC 00:00:5e:00:53:01": "MAC [MAC_ADDRESS]",
    "AKIA" + "EXAMPLE" * 2 + "AB": "[ACCESS_KEY]",
    'api_token = "0123456789abcdef0123456789"': 'api_token = "[SECRET]"',
    "commit 0123456789abcdef0123456789": None,
    "\ufeffa@b.c\ufeff\x00é": "\ufeff[EMAIL]\ufeff\x00é",
}


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def is_card(value):
    digits = extract_digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def test_core_spans_match_reference_regexes(spark, medium_dir, tmp_path):
    rng = random.Random(1)
    fragments = [
        *"@@...  -+_(é😀a0",
        "255",
        "007",
        "256",
        "4111",
        "1111",
        "1.2",
        "b.c",
        "+49 30 ",
    ]
    texts = ["".join(rng.choices(fragments, k=300)) for _ in range(1_500)]
    texts += [
        *EDGE_CASE_TEXTS,
        *MASKING_CASES,
        *(row["text"] for row in support.read_input_records(medium_dir)),
    ]
    write_table(
        tmp_path, DOCUMENTS, make_records("doc_id text", *enumerate(texts)), pieces=3
    )
    report_df = queries.personal_data_spans(spark, str(tmp_path))
    assert_no_python_or_shuffle(report_df)
    for text, (_, *counts, digest, spans) in zip(
        texts, sorted(collect_rows(report_df)), strict=True
    ):
        expected_spans = [
            [
                f"{kind}:{m.start()}:{m.end()}"
                for m in re.finditer(pattern, text or "")
                if is_valid(m[0])
            ]
            for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        ]
        core_spans = ",".join(
            span for kind_spans in expected_spans for span in kind_spans
        )
        assert (counts, digest) == (
            list(map(len, expected_spans)),
            sha256(core_spans.encode()).hexdigest(),
        )
        assert spans.startswith(core_spans)


def test_masking_uses_checksums_and_context(spark):
    cases = {text: masked or text for text, masked in MASKING_CASES.items()} | {
        t: t for t in EDGE_CASE_TEXTS
    }
    cases |= {
        "é a@b.c " * 50_000: "é [EMAIL] " * 50_000,
        "a@" + "b." * 99_999 + "c": "[EMAIL]",
    }
    cases |= {
        text: text
        for text in ("1 " * 100_000, "7" * 200_000 + "@", "a:" * 100_000 + "1")
    }
    masked_df = mask_personal_data(make_documents_df(spark, enumerate(cases)))
    assert_same_rows(masked_df, enumerate(cases.values()))


def test_context_window_spans_adjacent_matches_up_to_its_limit(spark):
    # These phone numbers are synthetic.
    phones = "(202) 555-0143, (202) 555-0199"
    masks = "[LOCAL_PHONE], [LOCAL_PHONE]"
    cases = {
        f"Tel: {phones}": f"Tel: {masks}",
        f"{phones} (fax)": f"{masks} (fax)",
        "routing 123456781, 123456780": "routing 123456781, [ROUTING_NUMBER]",
        f"Tel{'😀' * 29}{phones}": f"Tel{'😀' * 29}{masks}",
        f"Tel{'😀' * 30}{phones}": f"Tel{'😀' * 30}[LOCAL_PHONE], (202) 555-0199",
        f"{phones}{'😀' * 5}fax": f"{masks}{'😀' * 5}fax",
        f"{phones}{'😀' * 6}fax": f"(202) 555-0143, [LOCAL_PHONE]{'😀' * 6}fax",
    }
    masked_df = mask_personal_data(make_documents_df(spark, enumerate(cases)))
    assert_same_rows(masked_df, enumerate(cases.values()))


def test_scoring_handles_null_ids_duplicates_column_collisions_and_empty_input(spark):
    rows = [
        (None, "1.2.3.4"),
        (None, "1.2.3.4"),
        (1, "host 1.2.3.4"),
        (2, "1.2.3.4 build"),
    ]
    documents_df = make_documents_df(spark, rows).withColumn("spans", F.lit("mine"))
    scores_df = find_personal_data(documents_df).select("doc_id", "spans.score")
    assert_same_rows(scores_df, [(None, [0.7]), (None, [0.7]), (1, [1.0]), (2, [0.5])])
    assert find_personal_data(documents_df.limit(0)).isEmpty()
