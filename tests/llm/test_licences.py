"""Licence statements: those planted in the tables, and some made up for the test."""

from __future__ import annotations

import re

from quarry.llm.licences import find_licences, run_licences, term_sets
from samples import ODD_TEXTS, documents

KNOWN = {"apache": "Apache License", "gpl": "GNU General Public", "mit": "MIT License",
         "creative-commons": "CC BY", "all-rights-reserved": "All rights reserved"}


def test_documents_table(spark, tables_medium):
    want = set()
    for r in spark.read.parquet(f"{tables_medium}/documents.parquet").collect():
        for i, line in enumerate((r.text or "").split("\n")):
            want |= {(r.doc_id, i, f) for f, words in KNOWN.items() if re.match(f".{{0,40}}{words}", line)}
    got = run_licences(spark, tables_medium).collect()
    assert len(want) > 20
    assert {(r.doc_id, r.paragraph, r.family) for r in got if r.family != "unknown"} == want
    assert sum(r.family == "unknown" for r in got) <= 5


def test_made_up_statements(spark):
    prose = [f"the {a} of {b} went to the {c} and saw\na {b} near {a}" for a in "abcd" for b in "efgh"
             for c in "ijkl"]
    said = ["some words\nThis file is licensed under the Apache License, Version 2.0 only.",
            "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that these conditions are met:"]
    docs = documents(spark, said + prose + list(ODD_TEXTS)).withColumnRenamed("lang", "words")
    got = {(r.doc_id, r.paragraph, r.family) for r in find_licences(docs).collect()}
    assert {(1, 1, "apache"), (2, 0, "bsd")} <= got and len(got) <= 4


def test_notices_over_several_lines(spark):
    prose = [f"the {a} of {b} went to the {c} and saw\na {b} near {a}" for a in "abcd" for b in "efgh"
             for c in "ijkl"]
    said = ["""Copyright (c) 2001, Some Owner
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions
are met:
""", """The name of it

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:
""", """# A tool.
# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
"""]
    got = {(r.doc_id, r.paragraph, r.family) for r in find_licences(documents(spark, said + prose)).collect()}
    assert {(1, 3, "bsd"), (2, 2, "mit"), (3, 1, "gpl")} <= got
    assert {(i, f) for i, _, f in got if f != "unknown"} <= {
        (1, "bsd"), (1, "all-rights-reserved"), (2, "mit"), (3, "gpl")}


def test_every_paragraph_counts_in_training(spark):
    docs = spark.range(5000).selectExpr("id AS doc_id", "concat('The file\n--\nword', id, '\n', 'the file') AS text")
    assert {(tuple(sorted(r.terms)), r.n) for r in term_sets(docs).collect()} == {
        (("file", "the"), 10000), ((), 5000)}


def test_no_documents(spark):
    assert find_licences(documents(spark, [])).count() == 0
    assert find_licences(documents(spark, [None, ""])).count() == 0
