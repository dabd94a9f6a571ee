import pytest

from shelfcast.plans import features
from shelfcast.plans.oracle import reference_sql
from tests.oracle import assert_same

QUERIES = {
    "feature_base": features.feature_base,
    "encoder_mapping": features.encoder_mapping,
    "label_encode": features.label_encode,
    "label_encode_saved": features.label_encode_saved,
    "lag_features": features.lag_features,
    "rolling_features": features.rolling_features,
    "calendar_features": features.calendar_features,
    "feature_matrix": features.feature_matrix,
    "chronological_split": features.chronological_split,
}


def test_encoder_export_matches_mapping(spark, sf_dir, tmp_path):
    df = features.encoder_export(spark, sf_dir, out_dir=str(tmp_path / "enc"))
    assert_same(df, reference_sql("encoder_export"), sf_dir)
    exported = df.collect()
    fitted = features.encoder_mapping(spark, sf_dir).collect()
    by_col = {}
    for r in fitted:
        by_col.setdefault(r.column_name, {})[r.label] = r.code
    assert len(exported) == 2
    for r in exported:
        assert r.mapping == by_col[r.column_name]
        assert [r.mapping[c] for c in r.classes] == list(range(len(r.classes)))
        assert r.classes == sorted(r.classes)
