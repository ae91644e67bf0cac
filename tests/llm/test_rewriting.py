"""URL rules, surrogates, source mixing, benchmark leaks and the pipeline."""

from __future__ import annotations

import random
import re

import corpus_pipeline
from bulwark.llm.benchmark_leaks import drop_leaking, error_budget, find_leaks, least_distance, plain
from bulwark.llm.source_mix import mix_sources
from bulwark.llm.surrogates import replace_personal_data
from bulwark.llm.url_rules import SITE_RULES, judge_urls


def judged(url):
    """The longest site rule that fits, tried one by one."""
    _, sign, rest = (url or "").partition("://")
    host = re.split("[/?#]", rest)[0]
    path = re.split("[?#]", rest[len(host):])[0] if sign else ""
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(rule), rule) for _, rule in SITE_RULES for at, start in [(rule.split("/")[0], "/" + rule.split("/", 1)[1])]
            if (host == at or host.endswith("." + at)) and path.startswith(start)]
    return host, path, max(fits)[1] if fits else None


def test_urls_match_trying_every_rule(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/pages.parquet").select("page_id", "url")
    odd = [(-1, None), (-2, ""), (-3, "no scheme/org/"), (-4, "http://EXAMPLE.org/es/?a"), (-5, "x://org"), (-6, "a://b.org/://c.com/de/"),
           (-7, "http://notexample.org/es/1"), (-8, "http://www.spam-farm.example.com/en/"), (-8, "http://www.spam-farm.example.com/en/")]
    rows = judge_urls(spark, pages.union(spark.createDataFrame(odd, pages.schema))).collect()
    urls = dict([tuple(r) for r in pages.collect()] + odd)
    assert len(rows) == len(urls)
    for row in rows:
        assert (row["host"], row["path"], row["rule"]) == judged(urls[row["page_id"]])
    verdicts = {r["page_id"]: r["verdict"] for r in rows}
    assert (verdicts[-1], verdicts[-4], verdicts[-8]) == ("allow", "block", "block")
    assert judge_urls(spark, pages.limit(0)).count() == 0


def test_surrogates_keep_identity_and_form(spark):
    # Names, addresses and numbers here are made up for the test.
    texts = [(1, "Mail ann.lee@site.example or ANN.LEE@site.example, call +1 (212) 555-0100."), (2, "Mr. John Smith met Mrs Smith at 10.1.2.3"),
             (3, "г-н Борис Петров"), (4, None), (5, ""), (6, "version 3.0 of 2024, nothing personal"), (None, "4111 1111 1111 1111 or 4111111111111111")]
    texts += [(100 + i, f"Mr Name{chr(65 + i % 26)}{chr(97 + i // 26)} came") for i in range(60)]
    df = spark.createDataFrame([(i, t, "x") for i, t in texts], "doc_id long, text string, entity string")
    rows = {r["doc_id"]: r for r in replace_personal_data(spark, df, "key").collect()}
    assert len(rows) == len(texts) and rows[1]["entity"] == "x"
    mails = re.findall(r"\S+@[\w.]+\w", rows[1]["text"])
    assert len(set(mails)) == 1 and "lee" not in mails[0]
    assert re.search(r"\+\d \(\d{3}\) \d{3}-\d{4}\.$", rows[1]["text"]) and "555-0100" not in rows[1]["text"]
    both = re.fullmatch(r"Mr\. (\w[\w-]*) (\w[\w-]*) met Mrs (\w[\w-]*) at [\d.]+", rows[2]["text"])
    assert both[2] == both[3] != "Smith"
    assert re.fullmatch(r"г-н [А-Яа-яё-]+ [А-Яа-яё-]+", rows[3]["text"])
    assert (rows[4]["text"], rows[5]["text"], rows[6]["text"]) == (None, "", texts[5][1])
    spaced, joined = rows[None]["text"].split(" or ")
    assert spaced.replace(" ", "") == joined != "4111111111111111"
    names = [rows[100 + i]["text"] for i in range(60)]
    assert len(set(names)) == 60 and not any("Name" in n for n in names)
    assert replace_personal_data(spark, df.limit(0), "key").count() == 0


def test_names_stay_one_person_through_a_text(spark):
    # Names and numbers here are made up for the test.
    texts = {1: "Mr John Smith came. John Smith sat down, and Smith spoke; SMITH's goldsmith did not.", 2: "Dr Jane Miller met Prof. A. B. Miller on Monday.",
             3: "Ask Mr Miller Monday. On Monday, Miller is in.", 4: "John and Smith are in no text with a title here.", 5: "Use version 1.2.3.4 from 10.20.30.40.",
             6: "Card 4111 1111 1111 1111, call +49 30 12345678.", 7: "Mr Olden " + "and Olden too " * 50_000}
    rows = [(i, t, "a", "b", "c") for i, t in texts.items()] * 2
    df = spark.createDataFrame(rows, "doc_id long, text string, _found string, row string, special string")
    result = replace_personal_data(spark, df, "key")
    assert result.columns == df.columns
    found = result.collect()
    assert len(found) == len(rows) and len(set(found)) == len(texts) and {tuple(r)[2:] for r in found} == {("a", "b", "c")}
    new = {r["doc_id"]: r["text"] for r in found}
    first, last = re.fullmatch(r"Mr ([\w-]+) ([\w-]+) came\. \1 \2 sat down, and \2 spoke; [A-Z-]+'s goldsmith did not\.", new[1]).groups()
    assert (first, last) != ("John", "Smith") and f"{last.upper()}'s" in new[1] and "SMITH" not in new[1]
    jane, miller = re.fullmatch(r"Dr ([\w-]+) ([\w-]+) met Prof\. A\. B\. \2 on Monday\.", new[2]).groups()
    assert jane != "Jane" and miller != "Miller"
    assert new[3] == f"Ask Mr {miller} Monday. On Monday, {miller} is in."
    assert new[4] == texts[4]
    assert re.fullmatch(r"Use version 1\.2\.3\.4 from (?!10\.20\.30\.40)[\d.]+\.", new[5])
    card, phone = re.fullmatch(r"Card (4[\d ]{18}), call \+49 (\d\d \d{8})\.", new[6]).groups()
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(card.replace(" ", "")))]
    assert sum(d - 9 * (d > 9) for d in doubled) % 10 == 0 and card != "4111 1111 1111 1111" and phone != "30 12345678"
    assert "Olden" not in new[7] and new[7].count(" too ") == 50_000


def test_common_forms_of_addresses_and_telephone_numbers_are_replaced(spark):
    # Addresses and numbers here are made up for the test.
    phones = ["555-123-4567", "(415)555-0134", "+442071838750", "+49 30 1234567", "+33 1 42 68 53 00", "030 / 1234567", "01.42.68.53.00",
              "0049 30 1234567", "+44 (0)20 7183 8750", "4155550134", "8 (912) 345-67-89", "612 345 678", "91 234 56 78", "1-415-555-0134"]
    mails = ["rené@example.fr", "anna@müller.example", "jörg.klein@example.de", "иван@пример.рф", "用户@例子.中国"]
    rows = [(i, f"Write to {mention}, please.") for i, mention in enumerate(phones + mails)]
    kept = ["on 2024-05-17 10:30", "on 01.02.2024 10:30", "2019 2020 2021", "about +10 000 000 or 750 000 000", "e is 2.7182818284", "in 1700000000",
            "ISBN 978-0-306-40615-7", "0.0123456789"]
    rows += [(100 + i, text) for i, text in enumerate(kept)] + [(200, "请联系ann@example.com谢谢")]
    found = {r["doc_id"]: r["text"] for r in replace_personal_data(spark, spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()}
    for i, phone in enumerate(phones):
        form = re.sub(r"\d", "#", phone)
        assert re.sub(r"\d", "#", found[i]) == f"Write to {form}, please." and phone not in found[i]
    for i, mail in enumerate(mails, len(phones)):
        assert re.fullmatch(r"Write to \w+@example\.(com|net|org), please\.", found[i], re.ASCII), mail
    assert [found[100 + i] for i in range(len(kept))] == kept
    assert re.fullmatch(r"请联系[a-z]+@example\.(com|net|org)谢谢", found[200]) and "ann@" not in found[200]


def test_sources_reach_their_weights(spark):
    df = spark.createDataFrame([(i, "word " * 10, "big" if i % 10 else None) for i in range(5000)] + [(None, None, "big"), (1, "", "big")],
                               "doc_id long, text string, source string")
    mixed = mix_sources(spark, df, exponent=0.5)
    assert mixed.columns == ["doc_id", "text", "source", "copy"]
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(counts[None] / 1250 - 1) < 0.15 and abs(counts["big"] / 3750 - 1) < 0.1
    only = mix_sources(spark, df, {"big": 1.0})
    assert {r["source"] for r in only.select("source").distinct().collect()} == {"big"}
    assert mix_sources(spark, df.limit(0)).count() == 0


def whole_table_distance(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        last, row[0] = row[0], i
        for j, b in enumerate(text, 1):
            last, row[j] = row[j], min(last + (a != b), row[j] + 1, row[j - 1] + 1)
    return min(row)


def test_edit_distance_matches_the_whole_table():
    rng = random.Random(2)
    for _ in range(300):
        item, text = ("".join(rng.choice("abc") for _ in range(rng.randint(1, n))) for n in (12, 30))
        assert least_distance(item, text) == whole_table_distance(item, text)


def test_edited_items_are_found(spark, sf001):
    benchmark = spark.read.parquet(f"{sf001}/benchmark.parquet")
    item = benchmark.where("item_id = 0").first()["text"]
    edits = error_budget(plain(item))
    changed = list(plain(item))
    for i in range(edits):
        changed[7 + 15 * i] = "#"
    docs = spark.createDataFrame([(1, "Before. " + item.upper() + " After."), (2, "x " + "".join(changed).replace("#", "q") + " y"),
                                  (3, item[: len(item) // 2]), (4, None), (5, "")], "doc_id long, text string")
    found = {r["doc_id"]: (r["item"], r["distance"]) for r in find_leaks(docs, benchmark).collect()}
    assert set(found) == {1, 2} and found[1] == ("0", 0) and 0 < found[2][1] <= edits
    assert find_leaks(docs, benchmark.limit(0)).count() == 0


def test_short_items_match_whole_words_only(spark):
    benchmark = spark.createDataFrame([("a", "No."), ("b", "北京大学")], "item_id string, text string")
    docs = spark.createDataFrame([(1, "I know nothing now"), (2, "No"), (3, "He said: no!"), (4, "no-one, piano"), (5, "他在北京大学学习"), (6, "casino")],
                                 "doc_id long, text string")
    assert sorted(map(tuple, find_leaks(docs, benchmark).collect())) == [(2, "a", 0), (3, "a", 0), (4, "a", 0), (5, "b", 0)]
    assert {r["doc_id"] for r in drop_leaking(docs, benchmark).collect()} == {1, 6}


def test_pipeline_keeps_clean_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf001)
        assert kept.columns == docs.columns, name
        assert kept.count() > 0.8 * docs.count(), name
        assert stage(spark, docs.limit(0), sf001).count() == 0, name
