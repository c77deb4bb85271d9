"""The warehouse jobs run from the command line into given folders and databases."""

import datetime as dt
import os

import pytest
from gridhouse.plans import  plant_profile
from gridhouse.sources.parquet import SourceRoot
from tests.helpers import sf_dir


def test_profile_takes_a_table_of_company_groups(spark, tmp_dir):
    sources = SourceRoot(spark, sf_dir("sf0.01"))
    groups = sources["centrales"].select("id_coordinado").distinct().selectExpr("id_coordinado AS id_grupo", "'one name' AS gruponombre")
    profile = plant_profile.publish_plant_profile(sources, f"{tmp_dir}/profile", "cli_profile_analytics", groups=groups)
    assert {r[0] for r in profile.where("gruponombre is not null").select("gruponombre").distinct().collect()} == {"one name"}
