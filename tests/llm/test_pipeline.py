"""End-to-end test that each pipeline stage takes effect and clean documents pass through unchanged."""

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import col

import corpus_pipeline
from milepost.llm.piece_sampling import decode_pieces
from milepost.sources.tables import table_path
from tests.awkward import write_data_folder
from tests.llm.corpora import collect_by_id, read_table_rows


def test_each_stage_removes_its_target_defect(spark, larger_data, tmp_path):
    tables = {
        name: pq.read_table(table_path(larger_data, name))
        for name in ("documents", "labels", "benchmark")
    }
    high_quality_ids = {
        row["doc_id"] for row in tables["labels"].to_pylist() if row["quality"]
    }
    english_texts = [
        row["text"]
        for row in read_table_rows(larger_data, "documents")
        if row["doc_id"] in high_quality_ids and row["lang"] == "en"
    ]
    words = iter(reversed(" ".join(english_texts).split()[::3]))

    def generate_paragraphs(count: int) -> str:
        return "\n".join(
            " ".join(next(words) for _ in range(60)).strip(".,") + "."
            for _ in range(count)
        )

    shared_text = generate_paragraphs(3)
    unique_text = generate_paragraphs(2)
    original_text = generate_paragraphs(2)
    benchmark_text = tables["benchmark"]["text"][2].as_py()
    injected_texts = {
        "clean": shared_text,
        "repeats_lines": f"{unique_text}\n{shared_text}",
        "copies_all_lines": shared_text,
        "junk": generate_paragraphs(2).replace(" ", "$$$ ").replace("e$$$", "e###"),
        "original": original_text,
        "repeats_a_paragraph": f"Thus {original_text}",
        "near_copy": "\n".join(f"Then {line}" for line in original_text.splitlines()),
        "leak": f"{generate_paragraphs(2)} {benchmark_text}",
    }
    rows = [
        {
            "doc_id": 10**6 + index,
            "text": text,
            "lang": "en",
            "source": name,
            "n_chars": len(text),
        }
        for index, (name, text) in enumerate(injected_texts.items())
    ]
    tables["documents"] = pa.concat_tables(
        [tables["documents"], pa.Table.from_pylist(rows, tables["documents"].schema)]
    )

    result = corpus_pipeline.run(spark, write_data_folder(tmp_path, tables))
    decoded = collect_by_id(
        result.withColumn("text", decode_pieces(col("segmentations")[0]["ids"])).drop(
            "segmentations"
        )
    )
    retained_texts = {
        row["source"]: row["text"]
        for row in decoded.values()
        if row["source"] in injected_texts
    }
    deduped_text = f"Thus {original_text.splitlines()[0]}"
    assert retained_texts == {
        "clean": shared_text,
        "repeats_lines": unique_text,
        "original": original_text,
        "repeats_a_paragraph": deduped_text,
    }
    assert all(row["n_chars"] == len(row["text"]) for row in decoded.values())
    assert len(decoded) > 0.65 * len(tables["documents"])
