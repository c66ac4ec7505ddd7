"""Structured Streaming jobs: conversion, scoring, upserts and per-day accuracy."""
