"""Tests for building publication plans from image directories on disk."""

import logging

import pytest

from roomsift.plans.publishing import publication_plan, publication_resume, room_images
from tests.support import values, write_tables


@pytest.fixture
def folders(spark, tmp_path):
    """Create one campaign with three rooms and two messages, and another with no image directory."""
    campaign_dir = tmp_path / "images" / "1"
    photos = ["99/b.jpg", "99/_a.jpg", "100/รูป 1.jpg"]
    for path in [*photos, "99/.hidden", "100/old/x.jpg", "loose.jpg", ".git/x"]:
        (campaign_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (campaign_dir / path).touch()
    (campaign_dir / "empty").mkdir()
    data_dir = write_tables(
        tmp_path / "in",
        campaigns=[
            {
                "group_ids": ["a", None, "b"],
                "messages": ["99.", None, "100."],
                "footer": "!",
            },
            {"campaign_id": 2, "group_ids": ["a"], "messages": ["1."]},
        ],
        delivery_attempts=[
            {"room": "100", "group_url": "s/groups/a", "success": True},
            {"room": "100", "group_url": "s/groups/a", "success": False},
            {"room": "99", "group_url": "s/groups/a", "success": None},
        ],
    )
    return data_dir, str(campaign_dir.parent)


def test_room_images_includes_empty_directories_and_zero_byte_files(spark, folders):
    data_dir, image_dir = folders
    rooms = room_images(spark, data_dir, image_dir=f"file://{image_dir}")
    assert values(rooms, "room_no", "room", "images") == [
        (1, "100", ["100/รูป 1.jpg"]),
        (2, "99", ["99/_a.jpg", "99/b.jpg"]),
        (3, "empty", []),
    ]


def test_writes_plan_and_reports_rooms_without_message(
    spark, folders, tmp_path, caplog
):
    data_dir, image_dir = folders
    with caplog.at_level(logging.INFO, "roomsift"):
        publication_plan(spark, data_dir, str(tmp_path), image_dir=image_dir)
    plan = spark.read.parquet(f"{tmp_path}/publication_plan")
    assert values(plan, "post_no", "room", "group_id", "body", "error") == [
        (1, "100", "a", "100.!", None),
        (2, "100", "b", "100.!", None),
        (3, "99", "a", "99.!", None),
        (4, "99", "b", "99.!", None),
        (5, "empty", "a", None, "no_message"),
        (6, "empty", "b", None, "no_message"),
    ]
    assert values(spark.read.parquet(f"{tmp_path}/rooms_without_message"), "room") == [
        "empty"
    ]
    assert "1 rooms have no message" in caplog.text


def test_delivered_posts_are_not_requeued(spark, folders, tmp_path):
    data_dir, image_dir = folders
    publication_resume(spark, data_dir, str(tmp_path), image_dir=image_dir, site="s")
    queue = spark.read.parquet(f"{tmp_path}/remaining_posts")
    assert values(queue, "queue_no", "post_no", "attempts") == [
        (1, 2, 0),
        (2, 3, 1),
        (3, 4, 0),
    ]
