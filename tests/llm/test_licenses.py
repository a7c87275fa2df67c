"""Licence notices and their inheritance, on texts made up for the test."""

import pyarrow as pa

from dimflow.llm import licenses


def test_nearest_directory_wins(spark):
    rows = [
        ("a/LICENSE", "Released under the MIT License."),
        ("a/b/COPYING", "This work is licensed under the GNU General Public License, version 3."),
        ("a/b/c/one", "plain text\nwithout a notice"),
        ("a/two", "plain"), ("a/two", "plain"), ("three", "plain"), (None, "plain"), ("a/empty", ""), ("a/null", None),
        ("a/b/own", "code by someone\n# Licensed under the Apache License, Version 2.0\nmore of the text here"),
    ]
    files = spark.createDataFrame(rows, "path string, text string").select("path", licenses.notices("text").alias("n"))
    files = files.select("path", "n.*")
    found = {r.path: (r.licenses, r.license_file) for r in files.collect()}
    assert found["a/LICENSE"] == (["MIT"], True)
    assert found["a/b/own"] == (["Apache-2.0"], False)
    assert found["a/two"] == found["a/null"] == found[None] == ([], False)
    inherited = sorted(map(tuple, licenses.inherited(files).collect()))
    assert inherited == [("a/b/c/one", ["GPL-3.0"]), ("a/empty", ["MIT"]), ("a/null", ["MIT"]), ("a/two", ["MIT"])]


def test_every_template_is_nearest_to_itself():
    ready = licenses.Templates(licenses.TEMPLATES)
    texts = [text for own in licenses.TEMPLATES.values() for text in own]
    names, whole = ready.scan(pa.array(texts))
    assert names == [[name] for name in ready.licenses] and all(whole)


def test_full_licence_files_hold_for_their_directory(spark):
    full = licenses.full_texts()
    # Copyright lines made up for the test.
    rows = [(f"{name}/LICENSE", f"Copyright (c) 2020 Some Body\nAll rights reserved.\n\n{texts[0]}") for name, texts in full.items()]
    rows += [(f"{name}/src/code", "plain text") for name in full]
    files = spark.createDataFrame(rows, "path string, text string").select("path", licenses.notices("text").alias("n"))
    files = files.select("path", "n.*")
    found = {r.path: (r.licenses, r.license_file) for r in files.collect()}
    assert {n: found[f"{n}/LICENSE"] for n in full} == {n: ([n], True) for n in full}
    assert dict(map(tuple, licenses.inherited(files).collect())) == {f"{n}/src/code": [n] for n in full}


def test_headers_of_several_lines():
    ready = licenses.Templates(licenses.TEMPLATES, licenses.HEADERS, licenses.full_texts())
    code = "\n\nimport os\n\ndef remove(path):\n    return os.unlink(path)\n" + "value = compute(value, other)\n" * 40

    def commented(text):
        words = text.split()
        return "#\n" + "\n".join("# " + " ".join(words[i : i + 9]) for i in range(0, len(words), 9)) + "\n#"

    expected = [(name, text) for name, own in licenses.HEADERS.items() for text in own]
    names, whole = ready.scan(pa.array(["# Copyright 2020 Some Body\n" + commented(text) + code for _, text in expected]))
    assert names == [[name] for name, _ in expected] and not any(whole)


def test_documents_with_notice_lines(spark, tiny):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{tiny}/documents.parquet").collect()}
    rows = licenses.document_licenses(spark, tiny).collect()
    assert len(rows) == len(docs)
    for r in rows:
        assert ("MIT" in r.licenses) == ("Released under the MIT License." in docs[r.doc_id])
        assert ("GPL-3.0" in r.licenses) == ("GNU General Public License, version 3" in docs[r.doc_id])
