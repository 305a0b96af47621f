"""Claims on a day's work, between runs started at once."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from threading import Barrier

import pytest

from starload.plans import incremental
from starload.session import run_database, run_folder
from starload.sources.claims import Claim, Claimed
from starload.sources.warehouse import ensure_fact_table


def test_one_of_many_gets_the_claim(spark):
    folder, together = run_folder(spark, "claims"), Barrier(8)

    def attempt(_):
        claim = Claim(spark, folder, "2016-03-01")
        together.wait(60)
        try:
            claim.__enter__()
        except Claimed as refusal:
            assert "2016-03-01" in str(refusal)
            return None
        return claim

    with ThreadPoolExecutor(8) as pool:
        held = [claim for claim in pool.map(attempt, range(8)) if claim]
    assert len(held) == 1
    held[0].__exit__(None, None, None)
    with Claim(spark, folder, "2016-03-01"):
        with Claim(spark, folder, "2016-03-02"):
            with pytest.raises(Claimed):
                Claim(spark, folder, "2016-03-01").__enter__()


def test_a_claim_is_renewed_while_its_holder_lives(spark):
    folder = run_folder(spark, "claims")
    crashed = Claim(spark, folder, "day", lease=2.0).__enter__()
    time.sleep(4)
    with pytest.raises(Claimed):
        Claim(spark, folder, "day", lease=2.0).__enter__()
    crashed._done.set()   # as if the process had ended without giving it back
    time.sleep(3)
    with Claim(spark, folder, "day", lease=2.0):
        pass


def test_late_run_does_not_load_the_day_again(spark, tiny):
    source = incremental.source_database(spark, tiny, incremental.ORDER_TABLES)
    name, claims = run_database(spark, "star"), run_folder(spark, "claims")
    store = incremental.checkpoint_store(spark, name, tiny)
    ensure_fact_table(spark, name, "by_day")
    day = store.next_day(incremental.FACT_TARGET)
    incremental.run_claimed_fact_load(spark, source, name, store, claims, day)
    with pytest.raises(Claimed, match=f"{day:%Y-%m-%d} was loaded"):
        incremental.run_claimed_fact_load(spark, source, name, store, claims, day)
    incremental.run_claimed_fact_load(spark, source, name, store, claims)
    assert (store.next_day(incremental.FACT_TARGET) - day).days == 2
