"""Tests for malformed and edge-case JSON bodies. All payloads are synthetic, with hand-written expected results."""

from riskweave.plans.alerting.webhooks import retrain_trigger_decision
from riskweave.plans.serving.requests import request_validation
from tests.odd_tables import at, write_rows

ITEM = '{"transaction_amt":5}'
TRAILING_FRAGMENTS = [
    ',"x":1',
    "}] junk",
    " junk",
    ',{"_seal":"0"}]}',
    '],"parts":[{},{}',
    f",{ITEM}",
    "]",
    ",",
    " /* note */",
]
ITEM_CASES = {
    f" {ITEM}\n": None,
    '{"transaction_amt":"5.0e0","note":1,"note":2,"broken":{"parts":[]}}': None,
    '{"transaction_amt":-1,"transaction_amt":1000000}': None,
    '{"transaction_amt":1e400}': "amount_too_large",
    '{"transaction_amt":"1e400"}': "amount_too_large",
    '{"transaction_amt":-1e400}': "amount_not_positive",
    '{"transaction_amt":0}': "amount_not_positive",
    '{"transaction_amt":"Infinity"}': "bad_type",
    '{"transaction_amt":5,"card1":true}': "bad_type",
    '{"transaction_amt":5,"card1":[1]}': "bad_type",
    '{"transaction_amt":null,"Transaction_Amt":5}': "missing_amount",
    '{"transaction_amt":NaN}': "bad_json",
    '{"transaction_amt":05}': "bad_json",
    '{"transaction_amt":5,}': "bad_json",
    '{"transaction_amt":5,"note":[1,}': "bad_json",
    "{'transaction_amt':5}": "bad_json",
    '"{\\"transaction_amt\\":5}"': "bad_json",
    f"[{ITEM}]": "bad_json",
    "null": "bad_json",
}


def make_batch_body(item):
    return f'{{"transactions":[{item}]}}'


def test_reject_reasons_for_single_and_batch_requests(spark, tmp_path):
    singles = ITEM_CASES | {ITEM + suffix: "bad_json" for suffix in TRAILING_FRAGMENTS}
    batches = {make_batch_body(item): reason for item, reason in ITEM_CASES.items()}
    batches |= {
        make_batch_body(ITEM) + suffix: "bad_json" for suffix in TRAILING_FRAGMENTS
    }
    batches |= {
        '{"a":1,"a":2,"transactions":[]}': None,
        '{"transactions":"[]"}': "bad_json",
        "{}": "bad_json",
    }
    batches |= {'{"transactions":[],"ignored":[1,,2]}': "bad_json"}
    cases = [("/predict", *case) for case in singles.items()] + [
        ("/predict/batch", *case) for case in batches.items()
    ]
    write_rows(
        tmp_path,
        "score_requests",
        [(key, at(0), *case[:2]) for key, case in enumerate(cases)],
    )
    results = sorted(request_validation(spark, str(tmp_path)).collect())
    assert [
        (*case[:2], row.reject_reason) for case, row in zip(cases, results, strict=True)
    ] == cases


def test_webhook_parsing_extracts_recall_and_skips_malformed_json(spark, tmp_path):
    def make_payload(annotations, prefix=""):
        alert = f'{{"status":"firing","labels":{{"alertname":"FraudRecallCritical"}},"annotations":{annotations}}}'
        return f'{{"note":1,"note":2,"alerts":[{prefix}{alert}]}}'

    expected_recalls = {
        make_payload('{"value":"0.9\\n"}'): 0.9,
        make_payload(
            '{"value":"\\t 6.10e-01\\r\\n"}',
            prefix='1,null,[],{"status":"firing","labels":3},',
        ): 0.61,
        make_payload('{"value":"1e400"}'): 0.5,
        make_payload('"not an object"'): 0.5,
    }
    bodies = [
        *expected_recalls,
        *(make_payload("{}") + suffix for suffix in TRAILING_FRAGMENTS),
    ]
    write_rows(
        tmp_path,
        "alert_webhooks",
        [(key, at(0), "prod", body) for key, body in enumerate(bodies)],
    )
    decisions = retrain_trigger_decision(spark, str(tmp_path)).collect()
    assert {
        bodies[row.webhook_id]: row.recall_used for row in decisions
    } == expected_recalls
