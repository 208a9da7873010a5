"""Uploaded CSV files: the Spark jobs against an independent pandas reading of each body."""
import io
import math
import os

import numpy as np
import pandas as pd
import pytest

from pyspark.sql import functions as F

from sparkeda.plans import typed_uploads, uploads

from conftest import assert_same_rows

MISSING = {"", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null", "None",
           "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"}
BOOLS = {"True": True, "TRUE": True, "true": True, "False": False, "FALSE": False, "false": False}


def _is_long(s):
    t = s[1:] if s[:1] in "+-" else s
    return t.isdigit() and t.isascii() and -2**63 <= int(s) < 2**63


def _is_double(s):
    import re
    return re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", s) is not None


def read_body(body):
    """pandas' own reading of a body as text, or None when a record is too long."""
    text = body[1:] if body.startswith("\ufeff") else body
    try:
        df = pd.read_csv(io.StringIO(text), dtype=str, keep_default_na=False, na_filter=False)
    except pd.errors.ParserError:
        return None
    return df.map(lambda v: None if (v is None or (isinstance(v, float) and math.isnan(v)) or v in MISSING) else v)


def infer(col):
    present = [v for v in col if v is not None]
    if len(col) == 0:
        return "string"
    if not present:
        return "double"
    if all(_is_long(v) for v in present):
        return "long"
    if all(_is_double(v) for v in present):
        return "double"
    if len(present) == len(col) and all(v in BOOLS for v in present):
        return "boolean"
    return "string"


def typed_frame(df):
    types = {c: infer(list(df[c])) for c in df.columns}
    out = {}
    for c, t in types.items():
        if t in ("long", "double"):
            out[c] = pd.to_numeric(pd.Series(df[c], dtype=object), errors="coerce").astype(float)
        elif t == "boolean":
            out[c] = df[c].map(lambda v: None if v is None else BOOLS[v])
        else:
            out[c] = df[c]
    return pd.DataFrame(out, columns=list(df.columns)), types


def clean(df, types, dedupe, drop, fill):
    if dedupe:
        df = df.drop_duplicates()
    if drop:
        return df.dropna()
    nums = [c for c, t in types.items() if t in ("long", "double")]
    for c in nums:
        s = df[c].dropna()
        if s.empty or fill == "None":
            continue
        if fill == "Mean":
            v = s.mean()
        elif fill == "Median":
            v = s.median()
        else:
            v = s.value_counts().sort_index().sort_values(ascending=False, kind="stable").index[0]
        df = df.assign(**{c: df[c].fillna(v)})
    return df


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def brute(data_root, request):
    folder = os.path.join(data_root, request.param)
    src = pd.read_parquet(os.path.join(folder, "csv_uploads.parquet"))
    out = {}
    for r in src.itertuples():
        raw = read_body(r.body)
        if raw is None:
            out[r.upload_id] = None
            continue
        typed, types = typed_frame(raw)
        out[r.upload_id] = dict(raw=raw, types=types, cleaned=clean(
            typed, types, r.remove_duplicates, r.drop_missing, r.fill_method), opts=r)
    return folder, out


def test_schema_inference(spark, brute):
    folder, b = brute
    want = []
    for uid, u in b.items():
        if u is None:
            continue
        for pos, c in enumerate(u["raw"].columns, start=1):
            want.append((uid, pos, c, u["types"][c], int(u["raw"][c].isna().sum()), len(u["raw"])))
    assert_same_rows(uploads.upload_schema_inference(spark, folder).collect(), want)


def test_parse_rejects(spark, brute):
    folder, b = brute
    got = {r.upload_id for r in uploads.upload_parse_rejects(spark, folder).collect()}
    assert got == {uid for uid, u in b.items() if u is None}


def test_clean_summary(spark, brute):
    folder, b = brute
    want = []
    for uid, u in b.items():
        if u is None:
            continue
        c, o = u["cleaned"], u["opts"]
        want.append((uid, len(u["raw"]), len(c), len(u["raw"].columns), int(c.isna().sum().sum()),
                     int(c.duplicated().sum()), bool(o.drop_missing and o.fill_method != "None")))
    assert_same_rows(uploads.upload_clean_summary(spark, folder).collect(), want)


def _r2(x):
    return None if x is None or (isinstance(x, float) and math.isnan(x)) else float(np.rint(x * 100) / 100)


def test_describe(spark, brute):
    folder, b = brute
    want = []
    for uid, u in b.items():
        if u is None:
            continue
        for pos, c in enumerate(u["cleaned"].columns, start=1):
            if u["types"][c] not in ("long", "double"):
                continue
            s = u["cleaned"][c].dropna().astype(float)
            if s.empty:
                want.append((uid, pos, 0) + (None,) * 7)
                continue
            q = np.quantile(s, [0.25, 0.5, 0.75])
            std = s.std() if len(s) > 1 else None
            want.append((uid, pos, len(s), _r2(s.mean()), _r2(std), _r2(s.min()), _r2(q[0]), _r2(q[1]),
                         _r2(q[2]), _r2(s.max())))
    assert_same_rows(uploads.upload_describe(spark, folder).collect(), want, rel=1e-9, abs_tol=0.011)


def test_category_summary(spark, brute):
    folder, b = brute
    want = []
    for uid, u in b.items():
        if u is None:
            continue
        for pos, c in enumerate(u["cleaned"].columns, start=1):
            if u["types"][c] != "string":
                continue
            vc = u["cleaned"][c].dropna().value_counts()
            if vc.empty:
                want.append((uid, pos, 0, None, None))
                continue
            top = sorted(vc.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[0]
            want.append((uid, pos, len(vc), top[0], int(top[1])))
    assert_same_rows(uploads.upload_category_summary(spark, folder).collect(), want)


def test_correlation_pairs(spark, brute):
    folder, b = brute
    want = []
    for uid, u in b.items():
        if u is None:
            continue
        cols = list(u["cleaned"].columns)
        nums = [c for c in cols if u["types"][c] in ("long", "double")]
        for i, a in enumerate(nums):
            for c2 in nums[i + 1:]:
                both = u["cleaned"][[a, c2]].dropna().astype(float)
                if len(both) < 2 or both[a].std() == 0 or both[c2].std() == 0:
                    continue
                r = float(np.corrcoef(both[a], both[c2])[0, 1])
                want.append((uid, cols.index(a) + 1, cols.index(c2) + 1, r, abs(r)))
    assert_same_rows(uploads.upload_correlation_pairs(spark, folder).collect(), want, rel=1e-6)


def _numeric_series(u):
    cols = list(u["cleaned"].columns)
    for pos, c in enumerate(cols, start=1):
        if u["types"][c] in ("long", "double"):
            yield pos, c, u["cleaned"][c].dropna().astype(float).to_numpy()


def test_box_stats(spark, brute):
    folder, b = brute
    want = []
    for uid, u in b.items():
        if u is None:
            continue
        for pos, c, v in _numeric_series(u):
            if len(v) == 0:
                want.append((uid, pos, None, None, None, None, None, 0))
                continue
            q1, med, q3 = np.quantile(v, [0.25, 0.5, 0.75])
            lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
            want.append((uid, pos, float(v[v >= lo].min()), q1, med, q3, float(v[v <= hi].max()),
                         int(((v < lo) | (v > hi)).sum())))
    assert_same_rows(uploads.upload_box_stats(spark, folder).collect(), want)


def _bins(v, integral):
    n, mn, mx = len(v), v.min(), v.max()
    r = mx - mn
    if r == 0:
        return 1, mn, mx
    q1, q3 = np.quantile(v, [0.25, 0.75])
    w = min(max(2 * (q3 - q1) * n ** (-1 / 3), r / (2 * math.sqrt(n))), r / (math.log2(n) + 1))
    if integral and w < 1:
        w = 1.0
    return int(math.ceil(r / w)), mn, mx


def test_histogram_and_density_overlay(spark, brute):
    folder, b = brute
    hist, dens = [], []
    for uid, u in b.items():
        if u is None:
            continue
        for pos, c, v in _numeric_series(u):
            if len(v) == 0:
                continue
            bins, mn, mx = _bins(v, u["types"][c] == "long")
            r = mx - mn
            idx = np.zeros(len(v), dtype=int) if r == 0 else np.minimum(np.floor((v - mn) / r * bins), bins - 1).astype(int)
            for k in range(bins):
                hist.append((uid, pos, k, mn + k * (r / bins), mn + (k + 1) * (r / bins), int((idx == k).sum())))
            if len(v) < 2:
                continue
            h = v.std(ddof=1) * len(v) ** -0.2
            if not h > 0:
                continue
            for k in range(200):
                x = mn + k * (r / 199)
                d = float(np.exp(-0.5 * ((x - v) / h) ** 2).sum() / (len(v) * h * math.sqrt(2 * math.pi)))
                dens.append((uid, pos, k, x, d, d * len(v) * (r / bins)))
    assert_same_rows(uploads.upload_histogram(spark, folder).collect(), hist)
    assert_same_rows(uploads.upload_density_overlay(spark, folder).collect(), dens, rel=1e-7, abs_tol=1e-12)


def test_outlier_summary(spark, brute):
    folder, b = brute
    want = []
    for uid, u in b.items():
        if u is None:
            continue
        n_rows = len(u["cleaned"])
        for pos, c, v in _numeric_series(u):
            if len(v) == 0:
                want.append((uid, pos, 0, 0.0 if n_rows else None, None, None))
                continue
            q1, q3 = np.quantile(v, [0.25, 0.75])
            lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
            n = int(((v < lo) | (v > hi)).sum())
            want.append((uid, pos, n, _r2(n / n_rows * 100) if n_rows else None, lo, hi))
    assert_same_rows(uploads.upload_outlier_summary(spark, folder).collect(), want)


def test_top_categories(spark, brute):
    folder, b = brute
    want = []
    for uid, u in b.items():
        if u is None:
            continue
        for pos, c in enumerate(u["cleaned"].columns, start=1):
            if u["types"][c] != "string":
                continue
            vc = sorted(u["cleaned"][c].dropna().value_counts().items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))
            for rank, (v, n) in enumerate(vc[:20], start=1):
                want.append((uid, pos, rank, v, int(n)))
    assert_same_rows(uploads.upload_top_categories(spark, folder).collect(), want)


def test_insights(spark, brute):
    folder, b = brute
    want = []
    for uid, u in b.items():
        if u is None:
            continue
        df, cols = u["cleaned"], list(u["cleaned"].columns)
        rows = []
        nums = [c for c in cols if u["types"][c] in ("long", "double")]
        for i, a in enumerate(nums):
            for c2 in nums[i + 1:]:
                both = df[[a, c2]].dropna().astype(float)
                if len(both) < 2 or both[a].std() == 0 or both[c2].std() == 0:
                    continue
                r = float(np.corrcoef(both[a], both[c2])[0, 1])
                kind = "Strong" if abs(r) > 0.7 else "Moderate" if abs(r) > 0.4 else "Weak" if abs(r) > 0.1 else None
                if kind:
                    rows.append((kind, a, c2, None, "Positive" if r > 0 else "Negative", r))
        for c in cols:
            if u["types"][c] != "string":
                continue
            vc = sorted(df[c].dropna().value_counts().items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))
            if vc and len(df) and vc[0][1] / len(df) * 100 > 40:
                rows.append(("Category", c, None, vc[0][0], None, vc[0][1] / len(df) * 100))
        if not rows:
            rows.append(("None", None, None, None, None, None))
        want += [(uid, seq, *r) for seq, r in enumerate(rows, start=1)]
    assert_same_rows(uploads.upload_insights(spark, folder).collect(), want, rel=1e-6)


def test_read_one_upload_as_typed_table(spark, brute):
    folder, b = brute
    batch = uploads.load(spark, folder, materialize=False)
    spark_types = {"long": "bigint", "double": "double", "boolean": "boolean", "string": "string"}
    for uid, u in b.items():
        if u is None:
            continue
        df = uploads.read_upload(batch, uid)
        assert df.columns == list(u["raw"].columns)
        assert [t for _, t in df.dtypes] == [spark_types[u["types"][c]] for c in u["raw"].columns]
        assert df.count() == len(u["raw"])
        break


def test_exact_integers_signed_zeros_and_infinities(spark, tmp_path):
    """Files made up for the test: ids beyond the exact range of doubles, -0, and a number too large for a double."""
    body = "id,zero,big\n9007199254740993,0,1\n9007199254740992,0,2\n9007199254740993,-0,1\n,0,1e999\n"
    rows = [(1, 1, "a.csv", True, False, "None", body), (2, 1, "b.csv", False, False, "Mean", "x,t\n10,a\n,b\n20,c\n"),
            (3, 1, "c.csv", False, False, "None", "t\nonly text\n")]
    folder = str(tmp_path / "tables")
    spark.createDataFrame(rows, "upload_id long, owner_id long, file_name string, remove_duplicates boolean, "
                                "drop_missing boolean, fill_method string, body string").write.parquet(f"{folder}/csv_uploads.parquet")
    got = {r["upload_id"]: r for r in uploads.upload_clean_summary(spark, folder, str(tmp_path / "out")).collect()}
    assert (got[1]["rows_in"], got[1]["rows_out"], got[1]["missing_out"]) == (4, 3, 1)
    lines = spark.read.text(str(tmp_path / "out" / "files")).collect()
    by_id = {u: sorted(r["value"] for r in lines if r["upload_id"] == u) for u in (1, 2, 3)}
    assert [x.split(",")[:2] for x in by_id[1]] == [["", "0"], ["9007199254740992", "0"], ["9007199254740993", "0"], ["id", "zero"]]
    assert by_id[2] == ["10,a", "15,b", "20,c", "x,t"]
    bins = uploads.upload_histogram(spark, folder).where("upload_id = 1 and position = 3").collect()
    assert sum(r["count"] for r in bins) == 2
    one = uploads.read_first_upload(spark, folder)
    assert one.dtypes == [("id", "bigint"), ("zero", "bigint"), ("big", "double")]
    assert sorted(r["id"] or 0 for r in one.collect()) == [0, 9007199254740992, 9007199254740993, 9007199254740993]
    gaps = uploads.upload_missing_summary(spark, folder).collect()
    assert_same_rows(gaps, [(1, 1, "id", 1, 100 / 3), (2, 0, None, 0, 0.0), (3, 0, None, 0, 0.0)])


def small_uploads(spark, folder, bodies, **options):
    """A table of uploads with the given bodies, all of them made up for the test."""
    row = {"owner_id": 1, "file_name": "a.csv", "remove_duplicates": False, "drop_missing": False, "fill_method": "None"} | options
    rows = [(i + 1, *row.values(), body) for i, body in enumerate(bodies)]
    spark.createDataFrame(rows, "upload_id long, owner_id long, file_name string, remove_duplicates boolean, "
                                "drop_missing boolean, fill_method string, body string").write.parquet(f"{folder}/csv_uploads.parquet")
    return str(folder)


def test_modes_of_large_integers_and_one_column_files(spark, tmp_path):
    folder = small_uploads(spark, tmp_path, ["k,n\na,9007199254740993\nb,9007199254740993\nc,\nc,9007199254740992\nc,9007199254740993\n",
                                             "n\nx\n\"\"\ny\n"], fill_method="Mode")
    got = {r["upload_id"]: r for r in uploads.upload_clean_summary(spark, folder, f"{folder}/out").collect()}
    assert (got[1]["duplicates_out"], got[1]["missing_out"], got[2]["missing_out"]) == (1, 0, 1)
    lines = spark.read.text(f"{folder}/out/files").where("upload_id = 2").collect()
    assert [r["value"] for r in lines] == ["n", "x", '""', "y"]


def test_digits_before_a_line_break_are_text(spark, tmp_path):
    folder = small_uploads(spark, tmp_path, ['a,b\n"12\n",1\n13,2\n'])
    assert [r["inferred_type"] for r in uploads.upload_schema_inference(spark, folder).orderBy("position").collect()] == ["string", "long"]


def test_typed_tables(spark, brute, tmp_path):
    folder, b = brute
    store = str(tmp_path / "store")
    catalogue = typed_uploads.upload_typed_tables(spark, folder, store).collect()
    readable = {uid: u for uid, u in b.items() if u is not None}
    names = {"long": "bigint"}
    want = []
    for uid, u in readable.items():
        for pos, c in enumerate(u["raw"].columns, start=1):
            kind, cells = u["types"][c], [v for v in u["raw"][c] if v is not None]
            value = int if kind == "long" else float if kind == "double" else (lambda v: v.lower()) if kind == "boolean" else str
            want.append((uid, pos, c, names.get(kind, kind), len(u["raw"]), len(cells), len({value(v) for v in cells})))
    assert_same_rows(catalogue, want)
    for uid, u in list(readable.items())[::7]:
        table = typed_uploads.open_upload(spark, store, uid)
        assert table.columns == list(u["raw"].columns)
        assert [t for _, t in table.dtypes] == [names.get(u["types"][c], u["types"][c]) for c in table.columns]
        texts = [[v for v in u["raw"][c]] for c in table.columns]
        rows = table.collect()
        assert len(rows) == len(u["raw"])
        for k, (c, own) in enumerate(zip(table.columns, texts)):
            if u["types"][c] in ("long", "string"):
                assert [r[k] for r in rows] == [None if v is None else int(v) if u["types"][c] == "long" else v for v in own]
    with pytest.raises(KeyError):
        typed_uploads.open_upload(spark, store, -1)


def test_typed_tables_of_awkward_files(spark, tmp_path):
    folder = small_uploads(spark, tmp_path, ["a,A,a\n9007199254740993,x,true\n-0,,false\n", "only,header\n", "a\n1,2\n"])
    store = str(tmp_path / "store")
    assert {r["upload_id"] for r in typed_uploads.upload_typed_tables(spark, folder, store).collect()} == {1, 2}
    first, empty = (typed_uploads.open_upload(spark, store, i) for i in (1, 2))
    assert first.columns == ["a", "A", "a.1"] and [tuple(r) for r in first.collect()] == [(9007199254740993, "x", True), (0, None, False)]
    assert empty.dtypes == [("only", "string"), ("header", "string")] and empty.count() == 0


def test_version_changes(spark, tmp_path):
    folder = small_uploads(spark, tmp_path, ["a,b,c\n1,x,\n2,,\n", "bad\n1,2\n", "b,a,d\nx,1.5,1\n", "a\n", "a,d\n,1\n1,2\n"])
    table = spark.read.parquet(f"{folder}/csv_uploads.parquet").withColumn("uploaded_at", F.col("upload_id"))
    moved = table.withColumn("file_name", F.when(F.col("upload_id") == 5, "b.csv").otherwise(F.col("file_name")))
    types = uploads.UploadBatch(moved, materialize=False).types
    assert_same_rows(uploads.version_changes(types, moved).collect(), [
        (3, "a", 1, "retyped", "long", "double", 0.0, 0.0), (3, "b", 1, "same", "string", "string", 50.0, 0.0),
        (3, "c", 1, "removed", "double", None, 100.0, None), (3, "d", 1, "added", None, "long", None, 0.0),
        (4, "a", 3, "retyped", "double", "string", 0.0, None), (4, "b", 3, "removed", "string", None, 0.0, None),
        (4, "d", 3, "removed", "long", None, 0.0, None)])
