-- Each record of the feed once, with whether it is `fit` and whether its load is `accepted`.
with records as (
    select
        *,
        (${plans/is_fit}) as fit,
        (${plans/estimated_hire_date}) as estimate,
        count() over (partition by load_id, EmployeeNumber) as listings
    from (select distinct * from extract_history)
)
select *, bool_and(fit and listings = 1) over (partition by load_id) as accepted
from records
