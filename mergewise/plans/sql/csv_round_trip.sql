-- A header-CSV round trip returns every pr_list row unchanged.
SELECT repo, number, state, title, user_login, body, created_at, updated_at, closed_at, merged_at FROM pr_list
