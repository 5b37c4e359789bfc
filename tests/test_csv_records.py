"""CSV fields that hold line breaks: records across lines, blocks and file splits, and the way back from an export."""

import csv
import io
import os
from collections import Counter, defaultdict
from datetime import datetime
from decimal import Decimal

import pytest

from tests.compare import normalized
from tillbook.operators import cleaning
from tillbook.plans import queries as q
from tillbook.schema import  MISSING_TOKENS
from tillbook.sources.retail import read_table

AT = datetime(2023, 3, 1, 10)


def parsed_by_hand(lines):
    """(file, first line, fields) of every record, by Python's own CSV reader over each file."""
    files = defaultdict(list)
    for r in sorted(lines, key=lambda r: (r.src_file, r.src_line)):
        files[r.src_file].append(r.line)
    for name, texts in files.items():
        reader, start = csv.reader(io.StringIO("".join(t + "\n" for t in texts), newline="")), 1
        for fields in reader:
            if start > 1 and any(f.strip() for f in fields):
                yield name, start, fields
            start = reader.line_num + 1


def cleaned_by_hand(lines):
    """The cleaning rules over the latest landing of every file, row by row."""
    latest = {}
    for r in lines:
        latest[r.src_file] = max(latest.get(r.src_file, r.received_at), r.received_at)
    seen, kept = set(), []
    for name, start, fields in sorted(parsed_by_hand([r for r in lines if r.received_at == latest[r.src_file]])):
        no, code, text, units, date, price, customer, country = [None if f in MISSING_TOKENS else f for f in fields]
        row = (no, code, text, units and int(units), date, price and float(price), customer and float(customer), country)
        if row in seen:
            continue
        seen.add(row)
        if customer and row[3] and row[3] > 0 and row[5] and row[5] > 0:
            kept.append([*row[:4], datetime.fromisoformat(date), row[5], str(int(Decimal(customer))), country, name, start])
    votes = defaultdict(Counter)
    for row in kept:
        if row[2] is not None:
            votes[row[1]][row[2]] += 1
    for row in kept:
        if row[2] is None and votes[row[1]]:
            row[2] = min(votes[row[1]], key=lambda text: (-votes[row[1]][text], text))
    return kept


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_monthly_files(spark, data_root, scale):
    lines = read_table(spark, os.path.join(data_root, scale), "monthly_text").collect()
    want = normalized(cleaned_by_hand(lines))
    assert any("\n" in row[2] for row in want if row[2])
    assert normalized(q.monthly_files_to_clean(spark, os.path.join(data_root, scale)).collect()) == want
