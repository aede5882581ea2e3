"""Tests for encoding detection and its confidence scores."""

from __future__ import annotations

import random

import pytest

from stallwise.models.encodings import ENCODING_PRIORS, EncodingModel, with_encoding
from stallwise.operators.small import create_local_dataframe
from stallwise.plans.uploads import recovery
from stallwise.plans.uploads.cells import ingest_uploads
from stallwise.sources.files import Inbox
from stallwise.sources.tables import SellerData
from tests.building import write_files
from tests.by_hand import files
from tests.by_hand.cells import md5
from tests.comparing import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def model(spark, small_dir):
    return EncodingModel.learn_from(SellerData(spark, small_dir))


def choices(spark, model, contents):
    df = create_local_dataframe(
        spark, enumerate(contents), "place int, file_bytes binary"
    )
    return with_encoding(df, model).orderBy("place").collect()


def test_byte_pairs_are_counted_once_per_distinct_word(spark):
    texts_df = create_local_dataframe(
        spark, [("ДА ДА plain",), ("ДА é",), (None,)], "text string"
    )
    counts = EncodingModel.learn(texts_df).counts
    first, second = (byte - 126 for byte in "ДА".encode("koi8-r"))
    pairs = sorted([first, first * 130 + second, second * 130])
    assert [row[1:] for row in counts if row[0] == "koi8-r"] == [
        (pair, 1) for pair in pairs
    ]
    assert sum(count for encoding, _, count in counts if encoding == "latin-1") == 4


def test_saved_model_decodes_reencoded_exports(spark, model, samples, inbox, tmp_path):
    model.save(spark, f"{tmp_path}/model")
    loaded_model = EncodingModel.load(spark, f"{tmp_path}/model")
    assert loaded_model == model
    input_files = files.legacy_encoded_files(str(samples / "sf0.01"))
    source = Inbox(spark, write_files(inbox, input_files))
    encodings_df = recovery.write_detected_encodings(
        source, loaded_model, f"{tmp_path}/encodings"
    )
    decoded_df = recovery.decode_with_recorded_encodings(
        source, encodings_df
    ).selectExpr("file_id", "md5(text) AS text_md5")
    labels = [
        (file["file_id"], file["encoding"], md5([file["text"]], ""))
        for file in input_files
    ]
    labels_df = create_local_dataframe(
        spark, labels, "file_id bigint, true_encoding string, true_md5 string"
    )
    accuracy_df = recovery.accuracy_by_encoding(
        labels_df.join(encodings_df, "file_id").join(decoded_df, "file_id")
    )
    assert dict(
        collect_rows(accuracy_df.select("true_encoding", "accuracy"))
    ) == dict.fromkeys(ENCODING_PRIORS, 1.0)


def test_detects_encoding_of_unseen_words(spark, model):
    phrases = {
        "windows-1251": [
            "Дата",
            "Счёт №5; «Заря»",
            "ИТОГО К ОПЛАТЕ;Сумма",
            "вычет за услуги",
        ],
        "koi8-r": ["Дата", "Щётка для обуви", "вычет за услуги"],
        "gbk": ["北京,上海", "订单号码;数量"],
        "latin-1": ["Größe;Stück", "año,niño", "crème brûlée"],
        "utf-8": ["Дата", "Größe", "北京", "plain"],
    }
    cases = [(text, encoding) for encoding, texts in phrases.items() for text in texts]
    predictions = choices(
        spark, model, [text.encode(encoding) for text, encoding in cases]
    )
    assert [
        (text, row.chosen_encoding) for (text, _), row in zip(cases, predictions)
    ] == cases


def test_low_confidence_falls_back_to_default_encoding_order(spark, model):
    # Random bytes, and a single byte that is a valid letter in several encodings.
    noise_row, ambiguous_row, ascii_row = choices(
        spark, model, [random.Random(1).randbytes(400), b"1 \xf4 2", b"a,b"]
    )
    assert (
        noise_row.confidence < 0.1
        and ambiguous_row.confidence < 0.7
        and ascii_row.confidence == 1
    )
    assert (
        ambiguous_row.guess != "latin-1"
        and noise_row.chosen_encoding == ambiguous_row.chosen_encoding == "latin-1"
    )


def test_uploads_are_ingested_with_detected_encoding(spark, model, inbox, tmp_path):
    (inbox / "1_list.csv").write_bytes("Дата;Товар\n1;Ёршик\n".encode("windows-1251"))
    (inbox / "2_lone.csv").write_bytes(b"a;b\n1;\xf4\n")
    cells_df = ingest_uploads(
        spark, str(inbox), f"{tmp_path}/cells", model=model
    ).read()
    expected = [("Дата", "1"), ("Товар", "Ёршик"), ("a", "1"), ("b", "ô")]
    assert_same_rows(cells_df.select("column_name", "cell_text"), expected)
    encodings_df = recovery.write_detected_encodings(
        Inbox(spark, str(inbox)), model, f"{tmp_path}/encodings"
    )
    assert collect_rows(
        recovery.filter_uncertain_encodings(encodings_df).select("file_name")
    ) == [("lone.csv",)]
