SELECT
    game_date_est AS dim_game_date,
    season AS dim_season,
    team_id AS dim_team_id,
    player_id AS dim_player_id,
    player_name AS dim_player_name,
    start_position AS dim_start_position,
    team_id = home_team_id AS dim_home_team_id,
    (comment_text LIKE '%DNP%') IS TRUE AS dim_did_not_play,
    (comment_text LIKE '%DND%') IS TRUE AS dim_did_not_dress,
    (comment_text LIKE '%NWT%') IS TRUE AS dim_not_with_team,
    minutes AS m_minutes_played,
    fgm AS m_fgm, fga AS m_fga, fg3m AS m_fg3m, fg3a AS m_fg3a, ftm AS m_ftm, fta AS m_fta,
    oreb AS m_oreb, dreb AS m_dreb, reb AS m_reb, ast AS m_ast, stl AS m_stl, blk AS m_blk,
    turnovers AS m_turnover, pf AS m_pf, pts AS m_pts, plus_minus AS m_plus_minus
FROM $winning_lines
