"""Asking a model about offers. The ads, the chat ids and the model's replies are made up."""

import sys
from statistics import mean

import pytest
from pyspark import cloudpickle

from roomsift.models.offer_check import (
    PROMPT,
    PROMPTS_PER_CALL,
    classify_with_language_model,
)
from roomsift.plans.estimates import language_model_post_check
from tests.support import get_test_data_dir, offer, records, values, write_tables

REPLIES = {
    offer(
        "mine, chat @Ex.ann"
    ): 'Sure!\n```json\n{"status": "Owner",\n "line_id": "@ex.Ann"}\n```',
    offer("many units"): '{"status": "agent", "line_id": "invented"}',
    offer("hard to say"): '{"status": "maybe"}',
    offer("cut off"): '{"status": "own',
}


def scripted_model(prompts: list[str]) -> list[str | None]:
    return [REPLIES.get(prompt.removeprefix(PROMPT)) for prompt in prompts]


@pytest.fixture
def model_name():
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    yield f"{__name__}:scripted_model"
    cloudpickle.unregister_pickle_by_value(sys.modules[__name__])


def test_replies_are_checked_and_only_unanswered_texts_asked_again(
    spark, tmp_path, model_name, monkeypatch
):
    texts = [*REPLIES, offer("no reply"), offer("many units"), "a seeker"]
    data_dir = write_tables(
        tmp_path / "in", saved_posts=[{"post_link": "a", "content": ad} for ad in texts]
    )

    def check():
        checks = language_model_post_check(
            spark, data_dir, str(tmp_path), model=model_name
        )
        return [row[1:] for row in values(checks, "row_id", "status", "line_id")]

    owner = ("owner", "@ex.ann")
    agent = ("agent", None)
    unanswered = (None, None)
    assert check() == [owner, agent, unanswered, unanswered, unanswered, agent]
    for text in texts:
        monkeypatch.setitem(REPLIES, text, '{"status": "agent"}')
    assert check() == [owner, *[agent] * 5]


def test_a_call_that_fails_or_falls_short_loses_only_its_own_texts(spark):
    size = PROMPTS_PER_CALL

    def unreliable(prompts):
        call = int(prompts[0].split()[-1]) // size
        if call == 1:
            raise TimeoutError
        return ['{"status": "owner"}'] * (len(prompts) - (call == 2))

    texts = spark.range(0, 4 * size, 1, 1).selectExpr(
        "id AS digest", "string(id) AS content"
    )
    answered = values(classify_with_language_model(texts, unreliable), "digest")
    assert answered == [*range(size), *range(3 * size, 4 * size)]


def test_stand_in_model_marks_the_texts_it_learnt_from(spark, tmp_path):
    ads = [("mine", "owner"), ("fee", "agent"), ("mine", None), ("mine too", "skip")]
    posts = [
        {"post_link": "", "content": offer(text), "review_label": label}
        for text, label in ads
    ]
    checks = language_model_post_check(spark, write_tables(tmp_path, saved_posts=posts))
    assert (
        values(checks.filter("in_training"), "row_id") == [1, 2, 3]
        and checks.count() == 4
    )


def test_stand_in_model_on_verdicts_it_has_not_seen(spark, tmp_path):
    posts = records(get_test_data_dir("sf0.01"), "saved_posts")
    recent = [post for post in posts if post["saved_at"].month in (2, 3)]
    held_out = {post["row_id"]: post.pop("review_label") for post in recent}
    checks = language_model_post_check(
        spark, write_tables(tmp_path, saved_posts=posts)
    ).collect()
    judged = [
        check for check in checks if held_out.get(check.row_id) in ("owner", "agent")
    ]
    assert (
        len(judged) > 100
        and mean(check.status == held_out[check.row_id] for check in judged) > 0.8
    )
    assert {check.answered_by for check in checks} == {"wording"}


def test_stand_in_model_gives_no_answer_without_verdicts(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, saved_posts=[{"post_link": "", "content": offer("agent")}]
    )
    assert language_model_post_check(spark, data_dir).collect() == [
        (1, "", None, None, "wording", False)
    ]
