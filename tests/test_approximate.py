def test_heat_matrix_pivots_watch_list(spark, sf01):
    from roomheat.plans import hourly_reports as H
    by_day = {(str(r.day), r.game_name): r.sum_hot
              for r in H.category_heat_by_day(spark, sf01).collect()}
    matrix = H.category_heat_matrix(spark, sf01)
    assert len(matrix.columns) == 1 + 31
    cells = 0
    for row in matrix.collect():
        for day in matrix.columns[1:]:
            assert row[day] == by_day.get((day, row.game_name))
            cells += row[day] is not None
    assert cells == len(by_day)
