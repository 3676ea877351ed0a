-- The hire date that an extract row of `extract_date` implies.
case when year(extract_date) - YearsAtCompany between 1 and 9999
    then (extract_date - to_years(YearsAtCompany))::date
end
